"""A written catalogue is read back whole, or not at all."""

import pytest
from pyspark.errors import PySparkException

from recoforge.sources.catalog_file import read_catalog_file


def test_last_record_counts_and_blank_lines_are_skipped(spark, tmp_path):
    path = tmp_path / "catalogue.jsonl"
    path.write_text('{"id":"a","title":"Old","price":2.5,"categories":["x"]}\n\n \t\n'
                    '{"id":"b","title":"  \\u00e9 \\"q\\" ","categories":[],"rating_number":7}\n{"id":"a","title":"New"}\n')
    a, b = sorted(read_catalog_file(spark, str(path)).collect())
    assert (a.id, a.title, a.price, a.categories) == ("a", "New", None, None)
    assert (b.title, b.categories, b.rating_number) == ('  é "q" ', [], 7)


@pytest.mark.parametrize("line", ['{"id":"b"', '{"id":"b"} {"id":"c"}', '{"title":"no id"}', "[1]"])
def test_broken_lines_are_errors(spark, tmp_path, line):
    path = tmp_path / "catalogue.jsonl"
    path.write_text('{"id":"a"}\n' + line + "\n")
    with pytest.raises(PySparkException, match="not a catalogue record"):
        read_catalog_file(spark, str(path)).count()


def test_a_missing_file_is_an_error(spark, tmp_path):
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        read_catalog_file(spark, str(tmp_path / "none.jsonl"))
