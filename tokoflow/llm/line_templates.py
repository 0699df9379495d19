"""Removal of lines that recur across documents, found by a tree of line templates.

Digits are masked, then a line goes down a tree of fixed depth: by its number of
tokens, then by each of its leading tokens. A leading token that few lines share
at its place goes to a wildcard child, so "Posted by ana in news", "Posted by tom
in news" and even "ana sent this from a phone" each meet their kind in one leaf.
Within a leaf the tokens that the fewest lines share are the fields of a template,
at most one token out of five: the constant ones are in every line of the template
and a field's values only in some. Lines of fewer than five tokens have no fields.
Templates found in many documents, and in many more than the frequencies of their
words predict, are boilerplate: their lines stay in the first document only. All
steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize

# Documents that make a template recur.
MIN_DOCUMENTS = 10
# A template has at most one variable field for this many tokens.
TOKENS_PER_FIELD = 5
# A template recurs by chance if it is in fewer documents than this many times
# the lines expected of its words. Ordinary one-word sentences are in up to
# five times as many, as words do not follow each other independently.
OVER_CHANCE = 10

# Leading tokens by which a line goes down the tree; one of them may be a field.
LEADING_TOKENS = 3

FIELD = "<*>"
DIGITS = "[0-9]+"


def masked_lines(docs: DataFrame, text: str, *columns: Column) -> DataFrame:
    """All lines that are not blank, with ``columns`` and the line's place, every run of digits masked."""
    lines = F.split(F.regexp_replace(text, DIGITS, "0"), "\n")
    return docs.select(*columns, F.posexplode(lines).alias("at", "line")) \
        .withColumn("line", F.trim("line")).where("line != ''")


def with_leading_tokens(lines: DataFrame) -> DataFrame:
    """Add the number of tokens, ``size``, and hashes of the leading ones."""
    tokens = F.split("line", " ")
    return lines.withColumns({"size": F.size(tokens), **{
        f"token{at}": F.xxhash64(F.get(tokens, F.lit(at))) for at in range(LEADING_TOKENS)}})


def descend(lines: DataFrame, children: list[DataFrame]) -> DataFrame:
    """Add the ``node`` that a line reaches through the levels whose busy ``children`` are known.

    Lines that would need more wildcards than they may have fields are left out.
    """
    lines = lines.withColumns({"node": F.col("size").cast("long"), "wildcards": F.lit(0)})
    for at, busy in enumerate(children):
        rare = F.col("busy").isNull()
        lines = lines.withColumn("child", F.xxhash64("node", f"token{at}")).join(busy, "child", "left") \
            .withColumns({"node": F.when(rare, F.xxhash64("node", F.lit(FIELD))).otherwise(F.col("child")),
                          "wildcards": F.col("wildcards") + rare.cast("int")}) \
            .where((F.col("wildcards") <= 1) & (F.col("wildcards") * TOKENS_PER_FIELD <= F.col("size"))) \
            .drop("child", "busy")
    return lines


def busy_nodes(lines: DataFrame, node: Column, name: str, least: int) -> DataFrame:
    """Nodes that at least ``least`` lines reach."""
    counts = lines.groupBy(node.alias(name)).agg(F.count(F.lit(1)).alias("lines")).where(F.col("lines") >= least)
    return materialize(counts.select(name, F.lit(True).alias("busy")), "nodes")


def line_templates(docs: DataFrame, text: str, min_documents: int) -> DataFrame:
    """Templates that at least ``min_documents`` lines share: ``form`` (hash of a masked line), ``template``, ``general``."""
    starts = materialize(with_leading_tokens(masked_lines(docs, text)).drop("at", "line"), "line-starts")
    children: list[DataFrame] = []
    for at in range(LEADING_TOKENS):
        child = F.xxhash64("node", f"token{at}")
        children.append(busy_nodes(descend(starts, children), child, "child", min_documents))
    leaves = busy_nodes(descend(starts, children), F.col("node"), "node", min_documents)

    found = descend(with_leading_tokens(masked_lines(docs, text)), children).join(leaves, "node")
    forms = materialize(found.groupBy("node", "size", "line").agg(F.count(F.lit(1)).alias("lines"))
                        .withColumn("form", F.xxhash64("line")), "forms")
    placed = forms.where(F.col("size") >= TOKENS_PER_FIELD) \
        .select("form", "size", "node", "lines", F.posexplode(F.split("line", " ")).alias("at", "token")) \
        .withColumn("place", F.xxhash64("node", "at", "token"))
    shared = materialize(placed.groupBy("place").agg(F.sum("lines").alias("times"))
                         .where(F.col("times") >= min_documents), "shared-tokens")
    # Tokens that few lines share are fields, and so are the least shared others, up to the most fields allowed.
    tokens = F.array_sort(F.collect_list(F.struct("times", "at", "token")))
    constant = (F.col("size") - F.floor(F.col("size") / TOKENS_PER_FIELD)).cast("int")
    general = placed.join(shared, "place").groupBy("form", "size").agg(tokens.alias("tokens")) \
        .where(F.size("tokens") >= constant) \
        .select("form", F.array_sort(F.transform(F.slice("tokens", -constant, constant), lambda token: F.struct(
            token["at"].alias("at"), token["token"].alias("token")))).alias("constants"), "size")
    general = general.select("form", F.xxhash64("size", "constants").alias("template"),
                             F.array_join("constants.token", " ").alias("general"))
    # A line that is no template with fields stands for itself.
    own = forms.join(general, "form", "left") \
        .select("form", "lines", F.coalesce("template", "form").alias("template"), F.coalesce("general", "line").alias("general"))
    common = own.groupBy("template").agg(F.sum("lines").alias("all")).where(F.col("all") >= min_documents)
    return materialize(own.join(common, "template").select("form", "template", "general"), "templates")


def words(text: Column) -> Column:
    """Lower-cased words of a text, letters only; some may be empty."""
    return F.split(F.lower(F.regexp_replace(text, r"[^\p{L}\p{M}\s]", "")), r"\s+")


def over_chance(recurring: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """``recurring`` templates in many more documents than their words' frequencies predict."""
    known = materialize(docs.select(F.explode(words(F.col(text))).alias("word")).where("word != ''")
                        .groupBy("word").agg(F.count(F.lit(1)).alias("times")), "words")
    total = known.agg(F.sum("times")).first()[0] or 1
    lines = docs.agg(F.sum(F.size(F.split(text, "\n")).cast("long"))).first()[0] or 1
    return recurring.select("template", "documents", F.explode(words(F.col("general"))).alias("word")) \
        .join(known, "word").groupBy("template", "documents").agg(F.sum(F.log(F.col("times") / total)).alias("chance")) \
        .where(F.col("documents") >= OVER_CHANCE * lines * F.exp("chance")).select("template")


def drop_recurring_lines(docs: DataFrame, ids: list[str], text: str = "text",
                         min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` without lines whose template is in at least ``min_documents`` documents.

    Such a line stays in the document with the smallest ``ids`` that has it.
    ``ids`` must tell documents apart and are returned with all other
    columns; rows that agree in them count as one document and are treated
    alike. Lines that recur no more than their words let expect, such as
    one-word sentences, and lines without letters are never dropped. A null
    or empty text stays as it is, and an empty table gives an empty result.
    """
    name = F.struct(*ids)
    templates = line_templates(docs, text, min_documents)
    # Few lines recur, so only those are kept of this pass over all texts.
    placed = materialize(masked_lines(docs, text, name.alias("doc")).withColumn("form", F.xxhash64("line"))
                         .join(templates.select("form", "template").distinct(), "form")
                         .select("doc", "at", "template"), "recurring-lines")
    documents = placed.select("template", "doc").distinct() \
        .groupBy("template").agg(F.count(F.lit(1)).alias("documents"), F.min("doc").alias("first")) \
        .where(F.col("documents") >= min_documents)
    recurring = materialize(documents.join(templates.groupBy("template").agg(F.min("general").alias("general")), "template"),
                            "recurring")
    chosen = recurring.join(over_chance(recurring, docs, text), "template").select("template", "first")
    dropped = materialize(placed.join(chosen, "template").where(~F.col("doc").eqNullSafe(F.col("first")))
                          .groupBy("doc").agg(F.collect_set("at").alias("dropped")), "dropped-lines")
    whole = F.col(f"row.`{text}`")
    kept = F.array_join(F.filter(F.split(whole, "\n"), lambda line, at: ~F.array_contains("dropped", at)), "\n")
    # The row travels as one struct, so no column of it can clash with the join's own. Places grow with the
    # texts, so both are dealt out by document: sending all places to every task would only do for small tables.
    rows = docs.select(F.struct("*").alias("row"), name.alias("name")) \
        .join(dropped.hint("merge"), F.col("name").eqNullSafe(F.col("doc")), "left")
    cleaned = F.when(F.col("dropped").isNull(), whole).otherwise(kept)
    return rows.select(*[cleaned.alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns])
