"""Line dedup with a tree of line templates.

As in log parsing, a tree of fixed depth sorts lines by their number of tokens
and their first tokens, with digits masked. A line that recurs in enough
documents is a template as it stands. Lines of a leaf also share a template if
the most common tokens at their places, enough to be most of the line, are the
same, and so is the last token: sentences often start alike, but a variable field
has fixed text after it. The values of a variable field are each in fewer lines than the fixed
tokens around them, however many lines there are, so they rank last.
Lines of recurring templates stay in the first document and go in all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelens.llm.tables import broadcast_if_small, saved

#: Leading tokens that select a leaf, beside the number of tokens.
DEPTH = 3
#: Documents in which a template must occur to be dropped.
LEAST_DOCUMENTS = 3
#: Fixed tokens from which two documents suffice, as so long a passage doesn't recur by chance.
LONG_TOKENS = 20
#: Shorter lines recur by chance more often: each token less doubles the documents asked for.
SHORT_TOKENS = 5
#: Fewest tokens of a line with variable fields. Shorter sentences differ in one word or two without being of one make.
FIELD_TOKENS = 8
#: In scripts without spaces, two characters (Chinese, Japanese) or four (Thai, Lao, Tibetan, Burmese, Khmer) count as a token.
UNSPACED = r"([\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]{1,2}|[\u0E00-\u109F\u1780-\u17FF]{1,4}) ?"
#: Share of a line's tokens that a template with variable fields must fix.
FIXED_SHARE = 0.7
#: Leaves, 8 bytes each, up to which lines are matched with them by broadcast.
BROADCAST_LEAVES = 1_000_000


def _enough_documents(fixed: Column) -> Column:
    """Documents in which a template with so many fixed tokens must occur to be dropped."""
    return F.when(fixed >= LONG_TOKENS, 2).otherwise(LEAST_DOCUMENTS * F.pow(F.lit(2), F.greatest(SHORT_TOKENS - fixed, F.lit(0))))


def _masked(text: Column) -> Column:
    return F.regexp_replace(text, r"\d+", "<*>")


def _tokens(line: Column) -> Column:
    plain = F.length(line) == F.octet_length(line)
    return F.split(F.trim(F.when(plain, line).otherwise(F.regexp_replace(line, UNSPACED, "$1 "))), " ")


def _lines(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, line, tokens, leaf) of every document's different masked lines.

    Lines without letters are left out: they are layout, such as blank lines and
    brackets, or bare numbers, which would all look alike once masked.
    """
    split = docs.select("doc_id", F.explode(F.array_distinct(F.split(_masked(F.col("text")), "\n"))).alias("line"))
    tokens = split.filter(F.col("line").rlike(r"\p{L}")).withColumn("tokens", _tokens(F.col("line")))
    return tokens.withColumn("leaf", F.xxhash64(F.size("tokens"), *[F.get("tokens", F.lit(i)) for i in range(DEPTH)]))


def _templates(same: DataFrame) -> DataFrame:
    """Rows (leaf, key, fixed, template) of the different lines ``same`` that share most tokens with others of their leaf."""
    enough = F.ceil(FIXED_SHARE * F.size("tokens")) - DEPTH
    rest = F.slice("tokens", DEPTH + 1, F.greatest(F.size("tokens"), F.lit(DEPTH + 1)))
    last = F.xxhash64(F.element_at("tokens", -1))
    fields = same.filter(F.size("tokens") >= FIELD_TOKENS).select("leaf", "key", last.alias("last"), enough.alias("enough"), F.posexplode(rest).alias("place", "token"))
    fields = fields.select("leaf", "key", "last", "enough", F.xxhash64("place", "token").alias("token"))
    common = saved(fields.groupBy("leaf", "token").agg(F.count("*").alias("lines")).filter("lines > 1"), "common-tokens")
    ranked = fields.join(common, ["leaf", "token"]).groupBy("leaf", "key", "last", "enough").agg(F.sort_array(F.collect_list(F.struct("lines", "token")), asc=False).alias("found"))
    core = F.slice("found.token", 1, F.col("enough").cast("int"))
    return saved(ranked.filter(F.size("found") >= F.col("enough")).select("leaf", "key", (F.col("enough") + DEPTH).alias("fixed"), F.xxhash64("last", core).alias("template")), "templates")


def _recurring(lines: DataFrame) -> DataFrame:
    """Rows (leaf, key, first) of the lines whose template recurs, with the first document that has it."""
    same = lines.groupBy("leaf", "key").agg(F.count_distinct("doc_id").alias("documents"), F.min("doc_id").alias("first"), F.first("tokens").alias("tokens"))
    same = saved(same, "different-lines")
    as_is = same.filter(F.col("documents") >= _enough_documents(F.size("tokens"))).select("leaf", "key", "first")
    templates = _templates(same)
    shared = (
        lines.join(templates, ["leaf", "key"]).groupBy("leaf", "fixed", "template").agg(F.count_distinct("doc_id").alias("documents"), F.min("doc_id").alias("first"))
        .filter(F.col("documents") >= _enough_documents(F.col("fixed"))).select("leaf", "template", "first")
    )
    every = as_is.unionAll(templates.join(shared, ["leaf", "template"]).select("leaf", "key", "first"))
    return every.groupBy("leaf", "key").agg(F.min("first").alias("first"))


def drop_recurring_lines(docs: DataFrame) -> DataFrame:
    """Remove lines of recurring templates from all but the first document that has them.

    Returns a row per row of ``docs`` (doc_id, text, ...): ``doc_id``, ``n_lines``,
    ``n_dropped`` and ``text`` without the dropped lines. Null texts stay null and
    have no lines; rows that repeat a doc_id count as one document, and rows
    without one are left as they are.
    """
    docs = docs.select("doc_id", "text")
    lines = _lines(docs.filter("doc_id is not null"))
    leaves = lines.select("leaf", "doc_id", F.size("tokens").alias("size")).groupBy("leaf").agg(F.count("*").alias("lines"), F.max("size").alias("size"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    leaves = saved(leaves.filter((F.col("lines") >= _enough_documents(F.col("size"))) & (F.col("low") < F.col("high"))).select("leaf"), "leaves")
    shared = saved(
        lines.join(broadcast_if_small(leaves, BROADCAST_LEAVES), "leaf", "left_semi").select("doc_id", "leaf", F.xxhash64("line").alias("key"), "tokens"),
        "lines",
    )
    recurring = saved(_recurring(shared), "recurring-lines")
    dropped = (
        shared.select("doc_id", "leaf", "key").join(recurring, ["leaf", "key"]).filter("doc_id > first")
        .groupBy("doc_id").agg(F.collect_set("key").alias("dropped"))
    )
    every = F.split("text", "\n")
    kept = F.filter(every, lambda line: ~F.array_contains("dropped", F.xxhash64(_masked(line))))
    result = docs.join(dropped, "doc_id", "left").select(
        "doc_id", "text", F.when(F.col("text").isNull(), 0).otherwise(F.size(every)).alias("n_lines"), F.when(F.col("dropped").isNotNull(), kept).alias("kept")
    )
    return result.select(
        "doc_id", "n_lines", F.when(F.col("kept").isNull(), 0).otherwise(F.col("n_lines") - F.size("kept")).alias("n_dropped"),
        F.when(F.col("kept").isNull(), F.col("text")).otherwise(F.array_join("kept", "\n")).alias("text"),
    )
