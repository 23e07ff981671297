"""End-to-end jobs; every public function takes (spark, data_dir) and returns a DataFrame."""
