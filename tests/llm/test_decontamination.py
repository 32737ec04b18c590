"""Tests for benchmark decontamination. All questions are synthetic."""

from tests.llm.corpora import EDGE_CASE_ROWS, create_docs_df, sort_rows, generate_text
from tillhouse.llm import bloom
from tillhouse.llm.decontamination import drop_contaminated, find_contamination

QUESTION_TEMPLATE = (
    "{a} walks {n} {unit} to school, and {b} walks {m} {unit} farther than {c} does. "
    "If {d} turns back after {k} {unit}, how far is {e} from home?"
)


def make_question(a, b, n, m, unit, **overrides):
    return QUESTION_TEMPLATE.format(
        **dict(a=a, b=b, c=a, d=b, e=b, n=n, m=m, k=n, unit=unit) | overrides
    )


ORIGINAL_QUESTION = make_question("Tom", "Mia", 3, 5, "miles")
PASSAGE = generate_text("passage", 50)
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, PASSAGE),
    (3, "Which moon has lakes of methane?"),
    (4, "too short"),
    (5, None),
    (None, generate_text("no id", 40)),
]


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return (
        create_docs_df(spark, items)
        .drop("item_id")
        .withColumnRenamed("doc_id", "item_id")
    )


def embed_in_filler(text):
    return f"{generate_text(text, 30)} {text} {generate_text(text[::-1], 30)}"


CONTAMINATED_ROWS = [
    (1, embed_in_filler(ORIGINAL_QUESTION)),
    (2, embed_in_filler(ORIGINAL_QUESTION.upper().replace(",", " –\n"))),
    (3, embed_in_filler(make_question("Zoë", "Ivan", "1,250.5", "twelve", "km"))),
    (4, embed_in_filler(" ".join(PASSAGE.split()[10:23]))),
    (5, embed_in_filler("which moon has lakes of methane")),
    (6, generate_text("long", 200_000) + " " + PASSAGE),
]
CLEAN_ROWS = [
    (
        11,
        embed_in_filler(
            make_question("Zoë", "Ivan", 1, 2, "km", c="Ada", d="Ben", e="Cy", k=9)
        ),
    ),
    (12, embed_in_filler(make_question("Zoë", "Ivan", "Ada", "Ben", "km"))),
    (13, embed_in_filler(" ".join(PASSAGE.split()[10:22]))),
    (14, embed_in_filler("too short")),
    (15, " ".join(PASSAGE.split()[:7])),
    (16, " ".join(PASSAGE.split()[7:14])),
    (1, "a clean text under the id of a leak"),
]


def test_detects_only_copies_and_consistent_variants(spark):
    docs = (
        create_docs_df(spark, CONTAMINATED_ROWS + CLEAN_ROWS + EDGE_CASE_ROWS)
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    result_df = find_contamination(docs, create_benchmark_df(spark))
    matches_df = result_df.select(
        "doc_id", "item_id", "coverage", "first_word", "reparameterised"
    )
    assert sort_rows(matches_df.collect()) == [
        (1, 1, 1.0, 30, False),
        (2, 1, 1.0, 30, False),
        (3, 1, 1.0, 30, True),
        (4, 2, 0.26, 30, False),
        (5, 3, 1.0, 30, False),
        (6, 2, 1.0, 200_000, False),
        (None, None, 1.0, 0, False),
    ]


def test_matches_slot_values_with_different_word_counts(spark):
    pears_template = (
        "{0} picks {1} pears, so how many are left when {0} eats the ripest?"
    )
    items = [
        (1, ORIGINAL_QUESTION),
        (2, make_question("Anna Maria", "Jean-Luc", "two hundred", 5, "miles")),
        (3, pears_template.format("Tom", 7)),
        (4, "Who was Ada Quibble?"),
    ]
    longer_variant = make_question(
        "Mary Jane", "O'Neil", "twenty-five", "2 million", "km"
    )
    rows = [
        (1, embed_in_filler(longer_variant)),
        (2, embed_in_filler(make_question("Zoë", "Ivan", 1, 2, "km"))),
        (3, embed_in_filler("Exercise " + pears_template.format("Zoë", 9))),
        (
            4,
            embed_in_filler(
                make_question(
                    "Mary Jane", "Al Bo", 1, 2, "km", c="Jane Mary", d="Al", e="Al Cy"
                )
            ),
        ),
        (5, embed_in_filler("who was Ivan Zedvale")),
    ]
    result_df = find_contamination(
        create_docs_df(spark, rows), create_benchmark_df(spark, items)
    )
    matches_df = result_df.select(
        "doc_id", "item_id", "coverage", "last_word", "reparameterised"
    )
    assert sort_rows(matches_df.collect()) == [
        (1, 1, 1.0, 65, True),
        (1, 2, 1.0, 65, True),
        (2, 1, 1.0, 57, True),
        (2, 2, 1.0, 57, True),
        (3, 3, 1.0, 44, True),
    ]


def test_detects_variants_of_slot_heavy_questions(spark):
    race_template = (
        "Tom runs {} km in {} minutes and Mia runs {} km in {} minutes. Who is faster?"
    )
    mean_template = "Find the mean of the values " + ", ".join(["{}"] * 20)
    items = [
        (1, race_template.format(5, 20, 3, 15)),
        (2, mean_template.format(*range(20))),
        (3, "What is 12 + 30 + 7?"),
        (4, "2, 3, 5, 7, 11"),
    ]
    rows = [
        (1, embed_in_filler(race_template.format(8, 41, 6, 33))),
        (2, mean_template.format(*range(50, 70))),
        (
            3,
            embed_in_filler(
                ", ".join(mean_template.format(*range(50, 70)).split(", ")[:10])
            ),
        ),
        (4, embed_in_filler("what is 9 + 4 + 61")),
        (5, embed_in_filler("2, 3, 5, 7, 11")),
        (11, embed_in_filler(race_template.format(8, 8, 8, 8))),
        (12, embed_in_filler(", ".join(map(str, range(100, 140))))),
        (
            13,
            embed_in_filler(
                "Tom swims 5 km for 20 minutes but Mia swims 3 km for 15 minutes"
            ),
        ),
    ]
    result_df = find_contamination(
        create_docs_df(spark, rows), create_benchmark_df(spark, items)
    )
    matches_df = result_df.select(
        "doc_id", "item_id", "matched_words", "first_word", "reparameterised"
    )
    assert sort_rows(matches_df.collect()) == [
        (1, 1, 18, 30, True),
        (2, 2, 26, 0, True),
        (3, 2, 16, 30, True),
        (4, 3, 5, 30, True),
        (5, 4, 5, 30, False),
    ]


def test_saturated_bloom_filter_drops_only_contaminated_rows(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_FILTER_BITS", 64)
    clean_rows = CLEAN_ROWS * 2 + [(None, None), (20, "")]
    docs = create_docs_df(
        spark, CONTAMINATED_ROWS[:5] * 2 + [(None, ORIGINAL_QUESTION)] + clean_rows
    )
    result_df = drop_contaminated(docs, create_benchmark_df(spark))
    assert result_df.dtypes == docs.dtypes
    assert sort_rows(result_df.select("doc_id", "text").collect()) == sort_rows(
        clean_rows
    )


def test_empty_corpus_or_benchmark_returns_no_rows(spark):
    assert (
        find_contamination(
            create_docs_df(spark, []), create_benchmark_df(spark)
        ).collect()
        == []
    )
    assert (
        find_contamination(
            create_docs_df(spark, CONTAMINATED_ROWS[:2]), create_benchmark_df(spark, [])
        ).collect()
        == []
    )
