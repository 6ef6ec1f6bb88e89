import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from pacelake.llm.corpus import read_table
from pacelake.llm.line_templates import (
    TemplateTree,
    drop_template_lines,
    find_recurring_lines,
)
from pacelake.llm.queries import boilerplate_free_texts
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    apply_random_edits,
    generate_text,
    collect_records,
    uses_python_udf,
    generate_words,
)
from tests.support import get_data_dir, collect_sorted_rows, session_settings, create_df

LOW_THRESHOLD_TREE = TemplateTree(min_documents=3)


def make_unique_word(number):
    """Encode a number as a unique, letters-only word."""
    return str(number).translate(str.maketrans("0123456789", "abcdefghij"))


def test_masks_variable_fields_and_ignores_prose(spark):
    def make_page_lines(doc_id):
        name = generate_words(doc_id, 1)[0]
        return [
            f"Posted by {name} on 2024-01-{doc_id:02} in Racing news",
            f"It was {generate_text(doc_id, 6)}",
            f"  Page {doc_id}\tof  {doc_id + 5}\r",
            f"Link to pit {'up again now' if doc_id % 2 else 'down since noon'}",
            f"{doc_id} {doc_id * 7}",
        ]

    docs = create_documents_df(
        spark, ["\n".join(make_page_lines(doc_id)) for doc_id in range(30)]
    )
    with session_settings(spark, {"spark.pacelake.maxBroadcastBytes": "0"}):
        lines = (
            find_recurring_lines(docs)
            .select("line_no", "template", "n_documents", "first_doc_id")
            .distinct()
        )
    assert collect_sorted_rows(lines) == [
        (0, "Posted by <*> on <*> in Racing news", 30, 0),
        (2, "Page <*> of <*>", 30, 0),
        (3, "Link to pit down since noon", 15, 0),
        (3, "Link to pit up again now", 15, 1),
    ]


def test_assigns_line_to_similar_template(spark):
    texts = ["We use cookies to improve this site"] * 3 + [
        "We use biscuits to improve this site",
        "We use a b c this site",
    ]
    assert collect_sorted_rows(
        drop_template_lines(create_documents_df(spark, texts), LOW_THRESHOLD_TREE),
        "doc_id",
        "text",
    ) == [
        (0, ""),
        (1, ""),
        (2, ""),
        (3, ""),
        (4, texts[4]),
    ]


def test_finds_rare_templates_in_skewed_data(spark):
    texts = [
        f"Posted by {make_unique_word(doc_id)} on 2024-01-02 in Racing news"
        for doc_id in range(100)
    ]
    texts += ["Posted by the editors of this fine site"] * 10_000
    texts += ["Posted by staff from our old paddock desk"] * 10 + [
        "Posted by guests from our old paddock desk"
    ]
    texts += ["Posted by hand, her letter came too late"]
    cleaned = drop_template_lines(create_documents_df(spark, texts))
    assert collect_sorted_rows(cleaned.filter(F.col("text") != ""), "text") == [
        (texts[-1],)
    ]


@pytest.mark.parametrize("n_names", [12, 240])
def test_finds_equally_frequent_templates_in_same_leaf(spark, n_names):
    templates = [f"Posted by <*> {generate_text(seed, 5)}" for seed in range(20)]
    texts = [
        templates[doc_id // 12].replace("<*>", make_unique_word(doc_id % n_names))
        for doc_id in range(240)
    ]
    lines = find_recurring_lines(create_documents_df(spark, texts))
    assert collect_sorted_rows(
        lines, "doc_id", "template", "n_documents", "first_doc_id"
    ) == [
        (doc_id, templates[doc_id // 12], 12, doc_id // 12 * 12)
        for doc_id in range(240)
    ]


def test_finds_all_brute_force_matches_without_false_positives(spark):
    rng = random.Random(0)
    lines = [rng.choices("abcdef", k=5) for _ in range(300)]
    patterns = [list(combinations(enumerate(line), 3)) for line in lines]
    pattern_counts = Counter(
        pattern for line_patterns in patterns for pattern in line_patterns
    )
    expected = {
        doc_id
        for doc_id, line_patterns in enumerate(patterns)
        if max(map(pattern_counts.get, line_patterns)) >= 6
    }
    docs = create_documents_df(
        spark, [" ".join(["It", "was", *line]) for line in lines]
    )
    actual = dict(
        collect_sorted_rows(
            find_recurring_lines(docs, TemplateTree(min_documents=6)),
            "doc_id",
            "template",
        )
    )
    assert expected and expected <= set(actual) and len(actual) < len(lines) / 2
    for doc_id, template in actual.items():
        is_similar = [
            sum(map(str.__eq__, line, template.split()[2:])) >= 3 for line in lines
        ]
        assert is_similar[doc_id] and sum(is_similar) >= 6


def test_short_lines_allow_one_variable_field(spark):
    templates = ["Posted by <*>", "Posted by <*> yesterday", "Logged in as <*>"]
    content = ["Thanks <*>", "It was <*> <*>", "12 34 <*>"]
    texts = [
        "\n".join(templates + content).replace("<*>", make_unique_word(doc_id))
        for doc_id in range(12)
    ]
    lines = find_recurring_lines(
        create_documents_df(spark, texts + ["Logged in from home"] * 200)
    ).filter(F.col("doc_id") < 12)
    assert collect_sorted_rows(lines, "doc_id", "line_no", "template") == [
        (doc_id, *line) for doc_id in range(12) for line in enumerate(templates)
    ]


@pytest.mark.parametrize("keep_first", [False, True])
def test_handles_edge_case_rows(spark, keep_first):
    rows = [
        (1, "menu\n\nfirst \r\nmenu"),
        (2, " \nmenu\n"),
        (3, "menu"),
        (3, "menu"),
        (3, "other\nmenu"),
        (4, None),
        (5, ""),
    ]
    rows += [(None, "menu"), (6, "mine\nmine\nmine"), (6, "mine"), (7, "mine\n\n")]
    docs = create_df(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        dict.fromkeys(["lines", "dropped", "version", "n_lines"], F.lit("x"))
    )
    cleaned = drop_template_lines(docs, LOW_THRESHOLD_TREE, keep_first)
    expected_first = (1, rows[0][1], 0) if keep_first else (1, "\nfirst \r", 2)
    assert collect_sorted_rows(cleaned, "doc_id", "text", "n_dropped") == [
        (None, "menu", 0),
        expected_first,
        (2, " \n", 1),
        (3, "", 1),
        (3, "", 1),
        (3, "other", 1),
        (4, None, 0),
        (5, "", 0),
        (6, "mine", 0),
        (6, "mine\nmine\nmine", 0),
        (7, "mine\n\n", 0),
    ]
    assert cleaned.columns == [*docs.columns, "n_dropped"] and not uses_python_udf(
        cleaned
    )


def test_handles_long_lines_and_large_line_counts(spark):
    long_line = f"The start {generate_text(1, 40_000)}"
    repeated_lines = "\n".join(["Read more"] * 30_000)
    texts = [
        f"{line}\n{repeated_lines}\nown {'xyzw'[doc_id]}"
        for doc_id, line in enumerate(
            [long_line] * 3 + [apply_random_edits(long_line, 1, 50)]
        )
    ]
    assert collect_sorted_rows(
        drop_template_lines(create_documents_df(spark, texts), LOW_THRESHOLD_TREE),
        "text",
    ) == [(f"own {suffix}",) for suffix in "wxyz"]


def test_empty_table(spark):
    assert drop_template_lines(create_documents_df(spark, [])).count() == 0


def test_query_drops_all_frequent_lines_and_few_rare_lines(spark):
    data_dir = get_data_dir("sf0.01")
    docs = [
        row["text"].split("\n")
        for row in collect_records(read_table(spark, data_dir, "documents"))
    ]
    docs_by_line = {}
    for doc_index, lines in enumerate(docs):
        for line in lines:
            docs_by_line.setdefault(line, set()).add(doc_index)
    dropped_rare_count = 0
    for lines, row in zip(
        docs, collect_records(boilerplate_free_texts(spark, data_dir)), strict=True
    ):
        rare_lines = [
            line for line in lines if len(docs_by_line[line]) < 10 or not line.strip()
        ]
        output_lines, rare_iter = row["text"].split("\n")[
            : len(lines) - row["n_dropped"]
        ], iter(rare_lines)
        assert all(line in rare_iter for line in output_lines) and row[
            "n_lines"
        ] == len(lines)
        dropped_rare_count += len(rare_lines) - len(output_lines)
    assert dropped_rare_count < 0.02 * sum(map(len, docs))
