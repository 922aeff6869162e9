import random
import re
import string
from collections import Counter, defaultdict

import pytest

from oreflow.llm import queries
from oreflow.llm.line_dedup import drop_template_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    load_texts,
    words_of,
)
from tests.support import assert_rows_equal, write_parquet

NAMES = ["ann", "bo", "cy", "dee", "eli", "flo"]


def get_line_template(line):
    tokens = words_of(line)
    masked = ["<*>" if re.search("[0-9@/]", token) else token for token in tokens]
    return (
        masked
        if 2 * sum(a != b for a, b in zip(tokens, masked, strict=True)) <= len(tokens)
        else tokens
    )


def expected_dropped_lines(texts, min_documents=5):
    """Return the (doc_id, line index) pairs to drop, using a pure-Python reference implementation."""
    fields_by_line = {
        (doc_id, line_idx): [
            (len(template), *template[:3], position, token)
            for position, token in enumerate(template)
        ]
        for doc_id, text in enumerate(texts)
        for line_idx, line in enumerate((text or "").split("\n"))
        if (template := get_line_template(line))
    }
    field_counts = Counter(
        field for fields in fields_by_line.values() for field in fields
    )
    lines_by_template = defaultdict(list)
    for line_key, fields in fields_by_line.items():
        constant_fields = [
            field for field in fields if field_counts[field] >= min_documents
        ]
        lines_by_template[
            tuple(
                constant_fields if len(constant_fields) / len(fields) >= 0.7 else fields
            )
        ].append(line_key)
    return {
        line_key
        for group in lines_by_template.values()
        if len({doc_id for doc_id, _ in group}) >= min_documents
        for line_key in group
    }


def generate_full_names(count):
    """Generate synthetic full names, drawing first and last names from the same pool of 1,000."""
    rng = random.Random(3)
    names = ["".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(1000)]
    return [" ".join(rng.choices(names, k=2)) for _ in range(count)]


def assert_remaining_texts(spark, retained_texts, dropped_texts):
    remaining_df = drop_template_lines(
        make_documents_df(spark, [*retained_texts, *dropped_texts])
    ).filter("text != ''")
    assert remaining_df.count() == len(retained_texts)
    assert_rows_equal(remaining_df.select("doc_id", "text"), enumerate(retained_texts))


def test_drops_templates_with_variable_fields_and_keeps_prose_with_shared_prefix(spark):
    # All texts, including the email addresses, are synthetic.
    texts = [
        f"Page {number} of 12\nIt was a {name} {name}ish day\n\n{number}.5 {number}0 kg\n"
        f"This post was  written by {name} for us\nWrite to {name}@example.com"
        for number, name in enumerate(NAMES)
    ]
    expected = [
        (n, f"It was a {name} {name}ish day\n\n{n}.5 {n}0 kg", 6, [0, 4, 5])
        for n, name in enumerate(NAMES)
    ]
    assert_rows_equal(drop_template_lines(make_documents_df(spark, texts)), expected)


@pytest.mark.parametrize("n_documents", [500, 20_000])
def test_drops_template_with_two_variable_words_regardless_of_value_frequency(
    spark, n_documents
):
    bylines = [
        f"This post was written by {name} for our weekly newsletter"
        for name in generate_full_names(n_documents)
    ]
    assert_remaining_texts(spark, [], bylines)


def test_drops_rare_templates_and_keeps_prose_in_same_leaf_as_frequent_template(spark):
    rng = random.Random(4)
    names = generate_full_names(20_000)
    frequent_lines = [
        f"This post was written by {name} for our weekly newsletter" for name in names
    ]
    aligned_field_lines = [
        f"This post was checked with {name} before it went out" for name in names[:5]
    ]
    shifted_field_lines = [
        f"This post was sent to you with thanks from {name}" for name in names[:5]
    ]
    same_prefix_prose = [f"This post was {generate_prose(rng, 8)}" for _ in range(300)]
    assert_remaining_texts(
        spark,
        same_prefix_prose,
        [*frequent_lines, *aligned_field_lines, *shifted_field_lines],
    )


def test_drops_timestamp_and_log_lines_with_recurring_labels_and_keeps_data_rows(spark):
    # All texts, including the log lines, are synthetic.
    retained_texts, dropped_texts = [], []
    for n, name in enumerate(generate_full_names(200)):
        date = f"2024-05-{n % 28 + 1:02}"
        time = f"{n // 60:02}:{n % 60:02}"
        dropped_texts += [
            f"Updated {date} {time}",
            f"{date} {time}:01 GET /p/{n} 200",
            f"{date} {time} 200 OK",
        ]
        retained_texts += [
            f"{date} {n}.5 {n}",
            f"{date} {n}.5 kg",
            f"Total {n} {n}.5 -{n}",
        ]
        retained_texts.append(f"{date} {time} /p/{n} {name.replace(' ', '')}")
    assert_remaining_texts(spark, retained_texts, dropped_texts)


def test_template_frequency_counts_distinct_documents(spark):
    texts = ["la la\n" * 9, "la la", "menu", "menu\nown", " menu \r"]
    cleaned_df = drop_template_lines(make_documents_df(spark, texts), min_documents=3)
    assert_rows_equal(
        cleaned_df.select("doc_id", "text"),
        enumerate([texts[0], "la la", "", "own", ""]),
    )


def test_query_matches_python_reference(spark, tmp_path):
    signatures = [f"Sent from the desk of {name} on day {len(name)}" for name in NAMES]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[6:9] * 4,
        *load_texts().values(),
        *signatures,
    ]
    write_parquet(make_documents_df(spark, texts), tmp_path / "documents.parquet")
    dropped_lines = expected_dropped_lines(texts)
    expected = []
    for doc_id, text in enumerate(texts):
        lines = text.split("\n") if text else []
        dropped_indices = [
            line_idx
            for line_idx in range(len(lines))
            if (doc_id, line_idx) in dropped_lines
        ]
        cleaned_text = "\n".join(
            line
            for line_idx, line in enumerate(lines)
            if line_idx not in dropped_indices
        )
        expected.append(
            (
                doc_id,
                len(lines),
                len(dropped_indices),
                dropped_indices,
                text and cleaned_text,
            )
        )
    assert_rows_equal(queries.texts_without_boilerplate(spark, str(tmp_path)), expected)
