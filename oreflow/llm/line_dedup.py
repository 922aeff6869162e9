"""Removing boilerplate lines through a fixed-depth template tree, in built-in expressions only.

The tree is that of the log parser Drain (He et al., 2017): a line descends by its number of tokens, then by its leading
tokens, to a leaf. Drain merges a leaf's lines one after another. Here the leaf counts its tokens by position instead,
which needs no order of the lines and no task that holds a whole leaf. Leaves, tokens and templates are told apart by
64-bit hashes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    isnull,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    when,
    xxhash64,
)

from oreflow.llm.corpus import Corpus, normalize_whitespace
from oreflow.operators.frames import checkpoint, compute_once
from oreflow.operators.lookup import join_lookup, sort_merge_join

WILDCARD = "<*>"
# Tokens with one of these hold a number, a date, an address or a path.
_VARIABLE_MARK = "[0-9@/]"
_VARIABLE_TOKEN = f"(?<![^ ])[^ 0-9@/]*+{_VARIABLE_MARK}[^ ]*+"
# A date, a time, an address or a path, as opposed to a plain number.
_STAMP = "[@/]|[0-9]:[0-9]|[0-9]-[0-9A-Za-z]++-[0-9]|[0-9][.][0-9]{1,2}[.][0-9]"
# A token with a letter and no variable mark.
_WORD = r"(?=[^ \p{L}]*+\p{L})[^ 0-9@/]++(?![^ ])"
# A plain number and its unit, as "2.5 kg". A word in capitals, as in "200 OK", is not taken for a unit.
_QUANTITY_WITH_UNIT = (
    rf"(?<![^ ])[-+]?[0-9]++(?:,[0-9]++)*+(?:[.][0-9]++)? (?!\p{{Lu}}{{2}}){_WORD}"
)


def drop_template_lines(
    docs: DataFrame,
    min_documents: int = 5,
    leading_tokens: int = 3,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Drop every line whose template occurs in ``min_documents`` or more documents.

    Lines end at line feeds, and their tokens are words. A template is a line with its variable fields generalised:

    - A token with a digit, ``@`` or ``/`` is variable, unless over half of the line's tokens are: that is data.
    - Stamps and log lines are not data, however many such tokens they have. They hold a date, a time, an address or a
      path, and a label: a word that is not a number's unit. Their first label is constant, so it has to recur.
    - The steadiest ``min_similarity`` of a line's tokens are constant, and the rest is variable. Lines that agree on
      less are prose which happens to begin alike. Tokens are compared with each other, not with a fixed count, so a
      field stays variable however often its values recur.
    - Steadiness is judged in two ways, and either template may recur: by how many lines of the leaf have the token in
      that position, and by how few values the position takes. The first tells apart templates whose fields lie in
      different positions. The second finds a rare template that shares its fields' values with a frequent one.

    ``text`` loses the dropped lines and is otherwise unchanged: null stays null, and lines without a word stay. Adds
    ``n_lines``, before dropping, and ``dropped_lines``, their numbers from 0. Copies of a document each count as a
    document, so remove those first.
    """
    corpus = Corpus.ranked(docs)
    lines = _parse_lines(corpus.rows, leading_tokens)
    occurrences = checkpoint(lines.drop("shape"))

    # In any other leaf every shape is its own template, so its tokens need no counting.
    leaves = occurrences.groupBy("leaf").agg(
        (
            (count("*") >= min_documents) & (F.min("shape_id") != F.max("shape_id"))
        ).alias("is_mixed")
    )
    mixed = join_lookup(
        lines, leaves.filter("is_mixed").select("leaf"), ["leaf"], "left_semi"
    )
    shapes = checkpoint(
        mixed.groupBy("leaf", "shape_id", "shape").agg(count("*").alias("n_lines"))
    )
    templates = _generate_candidate_templates(shapes, min_documents, min_similarity)

    matched = join_lookup(occurrences, templates, ["shape_id"])
    template = explode(coalesce("templates", array("shape_id")))
    matched = matched.select("rank", "line_number", template.alias("template"))
    spread = matched.groupBy("template").agg(
        count_distinct("rank").alias("n_documents")
    )
    recurring = spread.filter(col("n_documents") >= min_documents).select("template")
    dropped = join_lookup(matched, recurring, ["template"], "left_semi")
    dropped = dropped.groupBy("rank").agg(
        sort_array(collect_set("line_number")).alias("dropped_lines")
    )
    return corpus.result(
        _remove_dropped_lines(join_lookup(corpus.rows, dropped, ["rank"])),
        "n_lines",
        "dropped_lines",
    )


def _parse_lines(rows: DataFrame, leading_tokens: int) -> DataFrame:
    """Each line with a word: its ``shape``, in which tokens that look variable are masked, and its ``leaf``."""
    lines = rows.select(
        "rank", posexplode(split("text", "\n")).alias("line_number", "line")
    )
    lines = compute_once(
        lines, {"line": f"trim({normalize_whitespace('line')})"}
    ).filter("line != ''")
    counts = {
        "n_tokens": "octet_length(line) - octet_length(replace(line, ' ')) + 1",
        "n_variable": f"IF(line RLIKE '{_VARIABLE_MARK}', regexp_count(line, '{_VARIABLE_TOKEN}'), NULL)",
    }
    first_label = f"regexp_substr(regexp_replace(line, r'{_QUANTITY_WITH_UNIT}', ''), r'(?<![^ ]){_WORD}')"
    label = f"IF(2 * n_variable > n_tokens, IF(line RLIKE '{_STAMP}', {first_label}, NULL), NULL)"
    lines = compute_once(compute_once(lines, counts), {"label": label})
    masked = f"regexp_replace(line, '{_VARIABLE_TOKEN}', '{WILDCARD}')"
    shape = f"IF(2 * n_variable <= n_tokens OR label IS NOT NULL, {masked}, line)"
    return compute_once(lines, {"shape": shape}).select(
        "rank",
        "line_number",
        "shape",
        xxhash64("shape", "label").alias("shape_id"),
        xxhash64(
            "n_tokens", substring_index("shape", " ", leading_tokens), "label"
        ).alias("leaf"),
    )


def _generate_candidate_templates(
    shapes: DataFrame, min_lines: int, min_similarity: float
) -> DataFrame:
    """The ``templates`` of each ``shape_id`` that may share one. Each stands for the set of its constant fields."""
    fields = shapes.withColumn("tokens", split("shape", " ")).withColumn(
        "n_tokens", size("tokens")
    )
    fields = fields.select(
        "leaf",
        "shape_id",
        "n_lines",
        "n_tokens",
        posexplode("tokens").alias("place", "token"),
    )
    fields = fields.withColumn("field", xxhash64("leaf", "place", "token"))

    values = fields.groupBy("leaf", "place", "field").agg(
        F.sum("n_lines").alias("support")
    )
    variety = values.groupBy("leaf", "place").agg(count("support").alias("n_values"))
    # A token in fewer lines can't be part of a template that recurs.
    frequent = sort_merge_join(
        values.filter(col("support") >= min_lines), variety, ["leaf", "place"], "inner"
    )
    candidates = join_lookup(
        fields, frequent.drop("leaf", "place"), ["field"], "inner"
    ).groupBy("shape_id")
    candidates = candidates.agg(
        collect_list(struct("support", "n_values", "place", "field")).alias("fields"),
        expr(f"int(ceil({min_similarity} * max(n_tokens)))").alias("n_constant"),
    )
    templates = array_distinct(
        array(
            _template_hash("-f.support, f.n_values"),
            _template_hash("f.n_values, -f.support"),
        )
    )
    return candidates.filter("size(fields) >= n_constant").select(
        "shape_id", templates.alias("templates")
    )


def _template_hash(order: str) -> Column:
    """A hash of the set of the first ``n_constant`` of ``fields``, each an ``f``, in that order."""
    ranked = f"sort_array(transform(fields, f -> struct({order}, f.place, f.field AS field)))"
    return expr(
        f"aggregate(slice({ranked}, 1, greatest(n_constant, 1)), 0L, (bits, f) -> bits ^ f.field)"
    )


def _remove_dropped_lines(rows: DataFrame) -> DataFrame:
    rows = rows.withColumn("lines", split("text", "\n"))
    kept = expr(
        "transform(array_except(sequence(0, size(lines) - 1), dropped_lines), number -> lines[number])"
    )
    return rows.withColumns(
        {
            "text": when(isnull("dropped_lines"), col("text")).otherwise(
                array_join(kept, "\n")
            ),
            "n_lines": when(col("text") != "", size("lines")).otherwise(0),
            "dropped_lines": coalesce("dropped_lines", array().cast("array<int>")),
        }
    )
