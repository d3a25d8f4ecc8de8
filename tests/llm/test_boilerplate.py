import pytest
from pyspark.sql import functions as F

from playtally.llm.boilerplate import remove_boilerplate, find_cross_site_lines
from tests.llm import plain
from tests.support.comparing import sorted_rows

BOTH_STRATEGIES = pytest.mark.parametrize(
    "most_listed", [1000, 0], ids=["by list", "by join"]
)


@BOTH_STRATEGIES
def test_removes_lines_by_site_count_not_page_count(corpus, most_listed):
    pages = [
        (
            f"site{n % 12}",
            f"own {n}\n\n on {n % 12 // 5} five \nmenu of {n % 12}\nall\r\nall",
        )
        for n in range(120)
    ]
    documents = corpus([(n, text, site) for n, (site, text) in enumerate(pages)])
    cleaned = remove_boilerplate(documents, min_sites=5, most_listed=most_listed)
    result = cleaned.orderBy("doc_id").collect()
    assert [row.text for row in result] == plain.without_boilerplate(pages, 5)
    assert result[0].text == "own 0\n\nmenu of 0"
    assert (result[11].n_lines, result[11].n_removed) == (6, 2)


@pytest.mark.parametrize("sketch_bits", [8, 12])
def test_counts_exactly_only_near_threshold_without_misclassifying(spark, sketch_bits):
    site_counts = [1, 100, *range(990, 1011), 5000]
    lines = spark.range(1).select(F.explode(F.lit(site_counts)).alias("line"))
    lines = lines.withColumn("site", F.expr("explode(sequence(1, line))"))
    lines = lines.withColumn("site", F.xxhash64("line", "site"))
    *exact, approx = sorted_rows(
        find_cross_site_lines(lines.union(lines).repartition(4), 1000, sketch_bits)
    )
    assert exact == [(n_sites, n_sites, True) for n_sites in range(1000, 1011)]
    assert approx == (5000, pytest.approx(5000, rel=0.2), False)


@BOTH_STRATEGIES
def test_edge_case_rows(corpus, most_listed):
    long_text = "\n".join(f"line {n}\nshared" for n in range(30_000))
    documents = [
        (1, None, "a"),
        (2, "", "a"),
        (3, "shared", None),
        (None, "shared\nmine", None),
    ]
    documents += [
        (4, "twice", "b"),
        (4, "twice", "b"),
        (4, "x\nshared", "b"),
        (5, long_text, "b"),
    ]
    result = remove_boilerplate(corpus(documents), min_sites=2, most_listed=most_listed)
    assert sorted_rows(result.drop("site")) == [
        (None, 2, 1, "mine"),
        (1, 0, 0, None),
        (2, 1, 0, ""),
        (3, 1, 1, ""),
        *[(4, 1, 0, "twice")] * 2,
        (4, 2, 1, "x"),
        (5, 60_000, 30_000, long_text.replace("\nshared", "")),
    ]


def test_empty_input(corpus):
    assert remove_boilerplate(corpus([])).collect() == []
