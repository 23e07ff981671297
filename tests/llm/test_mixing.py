"""The mix keeps every source within one block of its weight, in every prefix."""

from collections import Counter

from recoforge.llm import mixing


def test_schedule_deviates_by_less_than_a_block():
    for parts in ([1], [1, 1], [3, 5, 2], [997, 1, 1, 1], [7] * 9 + [13, 24]):
        slots, total = mixing.block_slots(parts), sum(parts)
        assert sorted(s for own in slots for s in own) == list(range(total))
        for own, n in zip(slots, parts):
            for t in range(total + 1):
                assert abs(sum(s < t for s in own) - t * n / total) < 1


def test_whole_parts_sum_to_the_total():
    assert mixing.whole_parts([1, 1, 2], 100) == [26, 25, 49] or sum(mixing.whole_parts([1, 1, 2], 100)) == 100
    assert min(mixing.whole_parts([1e-9, 1.0])) == 1


def test_mix_keeps_weights_and_every_document(spark):
    rows = [(i, "a" if i % 3 else "b", i) for i in range(300)] + [(i, None, i) for i in range(300, 340)] + [(5, "a", 5)] * 3 + [(None, "b", 0)]
    docs = spark.createDataFrame(rows, "doc_id int, source string, slot int")
    weights = {"a": 5, "b": 3, None: 2}
    found = sorted(mixing.mix(docs, weights, block_rows=4).collect(), key=lambda r: r.position)
    assert [r.position for r in found] == list(range(len(found)))
    assert Counter((r.doc_id, r.source) for r in found if r.epoch == 0) == Counter((r[0], r[1]) for r in rows)
    seen = Counter()
    for n, r in enumerate(found, 1):
        seen[r.source] += 1
        for source, share in weights.items():
            assert abs(seen[source] - n * share / 10) < 4 * 2
    for at in range(0, len(found), 4):
        assert len({(r.source, r.block) for r in found[at:at + 4]}) == 1
        for source, share in weights.items():
            assert abs(sum(r.source == source for r in found[:at]) / 4 - at / 4 * share / 10) < 1.01
    assert mixing.mix(docs.limit(0)).count() == 0


def test_a_tiny_source_is_not_repeated_beyond_its_weight(spark):
    docs = spark.range(200_000).selectExpr("id as doc_id", "if(id < 32, 'tiny', 'large') as source")
    found = {r.source: r for r in mixing.mix(docs).groupBy("source").agg({"epoch": "max", "doc_id": "count"}).collect()}
    assert found["tiny"]["max(epoch)"] <= 4 and found["tiny"]["count(doc_id)"] <= 32 * 4 + 16
    assert found["large"]["max(epoch)"] == 0 or found["large"]["count(doc_id)"] < 200_000 + 16
