"""Tests for detecting verbatim and reparameterised benchmark items. The questions are synthetic."""

import re
from collections import Counter

from eventloom.llm import bloom, decontamination, queries
from eventloom.llm.decontamination import drop_contaminated, flag_contaminated
from tests.llm import plain
from tests.llm.corpora import (
    count_rows_by,
    make_documents,
    make_numbered_rows,
    generate_text,
    count_document_rows,
    sample_folder,
    read_sample_documents,
    read_sample_table,
)

QUESTION_TEMPLATE = (
    "{} buys {} {} of rice at the market and gives {} {} to {}. "
    "How much rice does {} have left after meeting {} on the way home?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Maya", "12", "kg", "three", "kg", "Omar", "Maya", "Omar"
)
ITEM_VARIANT = QUESTION_TEMPLATE.format(
    "Zoë", "1,250.5", "pounds", "7", "pounds", "Li", "Zoë", "Li"
)
NUMERIC_TEXT = " ".join(str(n * n) for n in range(20))


def create_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def test_handles_edge_case_documents_and_items(spark, rows):
    passage = generate_text("passage", 60)
    items = [
        (1, None),
        (2, ""),
        (3, "One"),
        (5, passage),
        (4, passage),
        (None, generate_text("no id", 70)),
    ]
    docs = make_documents(spark, rows)
    benchmark_df = create_benchmark_df(spark, items)
    flagged_df = flag_contaminated(docs, benchmark_df)
    clean_df = drop_contaminated(docs, benchmark_df)
    expected = Counter([(8, 1, 4), (9, 1, 4), (None, 1, None)] if rows else [])
    assert (
        count_rows_by(flagged_df.filter("contaminated"), "doc_id", "n_items", "item_id")
        == expected
    )
    assert flagged_df.count() == len(rows) and clean_df.dtypes == docs.dtypes
    assert count_document_rows(clean_df) == Counter(
        r for r in rows if r[0] not in (8, 9) and r[1] != items[-1][1]
    )


def test_empty_benchmark_keeps_all_documents(spark):
    docs = make_documents(spark, make_numbered_rows([BENCHMARK_ITEM, None]))
    assert drop_contaminated(docs, create_benchmark_df(spark, [])).count() == 2


def test_flags_reparameterised_items_only_with_consistent_substitutions(
    spark, like_a_cluster
):
    cases = {
        BENCHMARK_ITEM: (1, False),
        BENCHMARK_ITEM.upper().replace(" ", "\n"): (1, False),
        BENCHMARK_ITEM.title().replace(". ", "--"): (1, False),
        BENCHMARK_ITEM.replace("market", "old market"): (1, False),
        ITEM_VARIANT: (1, True),
        QUESTION_TEMPLATE.format("maya", "40", "g", "9", "g", "omar", "maya", "omar"): (
            1,
            True,
        ),
        QUESTION_TEMPLATE.format("Ada", "5", "kg", "2", "kg", "Ben", "Cleo", "Dan"): (
            None,
            False,
        ),
        QUESTION_TEMPLATE.format("Ada", "5", "kg", "2", "kg", "Ben", "Ben", "Ada"): (
            None,
            False,
        ),
        "They sell rice at the market and gives nothing away.": (None, False),
        "Name the seventh planet's moons.": (2, False),
        NUMERIC_TEXT: (3, False),
        " ".join(map(str, range(20))): (None, False),
    }
    texts = [
        f"{generate_text(n, 500)} {case} {generate_text(-n, 20)}"
        for n, case in enumerate(cases)
    ]
    items = [
        (1, BENCHMARK_ITEM),
        (2, "Name the seventh planet's moons"),
        (3, NUMERIC_TEXT),
    ]
    flagged_df = flag_contaminated(
        make_documents(spark, make_numbered_rows(texts)),
        create_benchmark_df(spark, items),
    )
    actual = flagged_df.orderBy("doc_id").select("item_id", "reparameterised").collect()
    assert dict(zip(cases, actual)) == cases


def test_phrase_shared_by_many_items_and_documents_is_aligned_once(spark, monkeypatch):
    excerpt_counts = []
    original_align = decontamination._aligned_tokens

    def align_spy(excerpts, item_windows):
        excerpt_counts.append(excerpts.count())
        return original_align(excerpts, item_windows)

    monkeypatch.setattr(decontamination, "_aligned_tokens", align_spy)
    phrase = "which of the following statements about the passage is true"
    items = [(n, f"{phrase} {generate_text(f'item {n}', 12)}") for n in range(40)]
    texts = [
        f"{generate_text(n, n)} {phrase if n % 50 else items[7][1]} said {n}"
        for n in range(100)
    ]
    flagged_df = flag_contaminated(
        make_documents(spark, make_numbered_rows(texts)),
        create_benchmark_df(spark, items),
    )
    assert count_rows_by(flagged_df.filter("contaminated"), "doc_id", "item_id") == {
        (0, 7): 1,
        (50, 7): 1,
    }
    assert excerpt_counts == [2]


def test_saturated_bloom_filter_does_not_change_result(spark, monkeypatch):
    monkeypatch.setattr(bloom, "_MAX_CELLS", 1)
    docs = make_documents(
        spark, make_numbered_rows([generate_text(0, 300), ITEM_VARIANT])
    )
    assert count_rows_by(
        drop_contaminated(docs, create_benchmark_df(spark, [(1, BENCHMARK_ITEM)])),
        "doc_id",
    ) == {(0,): 1}


def test_sample_contamination_is_consistent_with_ngram_overlap(spark):
    def find_overlapping_docs(width):
        def extract_ngrams(text):
            return set(plain.sliding_windows(re.findall(r"\w+", text.lower()), width))

        benchmark_ngrams = set().union(
            *(extract_ngrams(item["text"]) for item in read_sample_table("benchmark"))
        )
        return {
            doc_id
            for doc_id, text, _ in read_sample_documents()
            if extract_ngrams(text) & benchmark_ngrams
        }

    contaminated = (
        queries.decontamination(spark, sample_folder()).filter("contaminated").collect()
    )
    assert (
        set()
        < find_overlapping_docs(13)
        <= {row.doc_id for row in contaminated}
        <= find_overlapping_docs(8)
    )
