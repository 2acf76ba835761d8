"""Boilerplate lines that recur across documents, found with a log-template tree.

The tree has a fixed depth: a line goes to the node for its number of tokens, then to that
for its leading tokens, the first two or the first quarter of a longer line (or all long
sentences that open alike would meet).  Tokens with a digit are variable from the start.  In each leaf
the other tokens are compared place by place: one that many documents have there belongs
to the template, any other is a variable field.  Lines with the same template are
alike, and lines whose template recurs in enough documents are dropped.  Most of a
template must be fixed, so sentences that merely begin alike and rows of numbers stay.

A copied document repeats all its lines, and that is no template.  So texts are
grouped with their near copies first, and a template must recur in several groups:
however many copies a document has, it counts once.  Near copies are told by sketches,
the smallest hashes of a text's word runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petalflow.llm.components import connected_components
from petalflow.llm.scratch_tables import stored
from petalflow.operators.joins import join_small
from petalflow.sources.tables import read_table

#: Different documents that share a template at least; a long line does not recur by chance.
MIN_DOCUMENTS, MIN_DOCUMENTS_LONG = 5, 2
#: Words from which a line is long.
LONG = 50
#: Leading tokens that lead to a leaf: so many at least, and one for so many tokens of the line.
LEADING, LEADING_SHARE = 2, 4
#: Words in a run, hashes in a sketch, and how many of them are looked up to find near copies.
RUN, SKETCH, LOOKED_UP = 3, 32, 16
#: Share of common hashes from which two texts are near copies.
ALIKE = 0.6
VARIABLE = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
#: A token with a letter.
WORD = r"(?<!\S)[^\s\p{L}]*+\p{L}\S*+"


def text_lines(documents: DataFrame) -> DataFrame:
    """(doc_id, text_hash, line, content): the lines of all texts that are not blank."""
    lines = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("line", "content"))
    return lines.withColumn("content", F.trim("content")).where("content <> ''")


def without_numbers(text: Column) -> Column:
    """Tokens with a digit become a wildcard."""
    return F.when(text.rlike("[0-9]"), F.regexp_replace(text, VARIABLE, "<*>")).otherwise(text)


def leaf_of(line: Column) -> Column:
    """A line's leaf in the tree: its number of tokens (told by the spaces) and its leading ones."""
    tokens = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1
    leading = F.greatest(F.lit(LEADING), (tokens / LEADING_SHARE).cast("int"))
    return F.xxhash64(tokens, without_numbers(F.call_function("substring_index", line, F.lit(" "), leading)))


def parsed_lines(documents: DataFrame) -> DataFrame:
    """(doc_id, text_hash, line, tokens, leaf, whole): where each line ends up in the tree, and
    a hash of it all.  Lines with words in less than a third of their tokens are left out."""
    content = F.col("content")
    tokens = F.length(content) - F.length(F.replace(content, F.lit(" "), F.lit(""))) + 1
    words = F.when(content.rlike("[0-9]"), F.regexp_count(without_numbers(content), F.lit(WORD))).otherwise(tokens)
    return (text_lines(documents).where(3 * words >= tokens)
            .select("doc_id", "text_hash", "line", tokens.alias("tokens"), F.xxhash64(without_numbers(content)).alias("whole"),
                    leaf_of(content).alias("leaf")))


def text_sketch(text: Column) -> Column:
    """The smallest hashes of the word runs in a text, in order."""
    runs = F.transform(F.array(F.split(text, " ")), lambda words: F.transform(
        words, lambda word, i: F.xxhash64(word, *(F.get(words, i + k) for k in range(1, RUN)))))[0]
    return F.slice(F.sort_array(F.array_distinct(runs)), 1, SKETCH)


def near_copies(texts: DataFrame) -> DataFrame:
    """(node, component) for those of ``texts`` (text_hash, sketch) that have near copies.

    Each text is compared with the smallest text that holds a hash of its, so a large
    group of copies gives no more pairs than texts times hashes.
    """
    keys = texts.select("text_hash", F.explode(F.slice("sketch", 1, LOOKED_UP)).alias("key"))
    hubs = keys.groupBy("key").agg(F.min("text_hash").alias("hub"), F.max("text_hash").alias("last")).where("hub <> last")
    pairs = keys.join(hubs, "key").where("text_hash <> hub").select("text_hash", "hub").distinct()
    both = pairs.join(texts, "text_hash").join(texts.select(F.col("text_hash").alias("hub"), F.col("sketch").alias("other")), "hub")
    smallest = F.slice(F.sort_array(F.array_union("sketch", "other")), 1, SKETCH)
    common = F.size(F.array_intersect(F.array_intersect("sketch", "other"), smallest))
    return connected_components(both.where(common >= ALIKE * F.size(smallest)).select(F.col("text_hash").alias("a"), F.col("hub").alias("b")))


def least_documents(min_documents: int) -> Column:
    return F.when(F.col("tokens") >= LONG, min(min_documents, MIN_DOCUMENTS_LONG)).otherwise(min_documents)


def recurring(seen: DataFrame, key: str, min_documents: int) -> DataFrame:
    """Values of ``key`` that enough different documents have; ``seen`` has key, tokens and document."""
    return (seen.groupBy(key, "document").agg(F.first("tokens").alias("tokens"))
            .groupBy(key).agg(F.count("*").alias("documents"), F.first("tokens").alias("tokens"))
            .where(F.col("documents") >= least_documents(min_documents)).select(key))


def line_templates(lines: DataFrame, contents: DataFrame, min_documents: int) -> DataFrame:
    """(whole, template) for those ``lines`` (leaf, whole, tokens, document, doc_id, text_hash, line)
    of which at least two thirds are fixed; ``contents`` has the text of every line.

    Few leaves hold varied lines, so these are picked out before any text is moved.
    """
    place = ["doc_id", "text_hash", "line"]
    kinds = lines.groupBy("leaf", "whole").agg(F.count_distinct("document").alias("weight"), F.first("tokens").alias("tokens"),
                                               F.min(F.struct(*place)).alias("at"))
    wanted = join_small(contents.withColumn("leaf", leaf_of(F.col("content"))), lines.select("leaf").distinct(), "leaf", "left_semi")
    text = wanted.select(F.struct(*place).alias("at"), F.split(without_numbers(F.col("content")), " ").alias("words"))
    token = F.explode(F.filter(F.transform("words", lambda w, i: F.when(w != "<*>", F.xxhash64("leaf", i, w))), lambda t: t.isNotNull()))
    tokens = stored(kinds.join(text, "at").dropDuplicates(["leaf", "whole"]).select("whole", "weight", "tokens", token.alias("token")))
    fixed = (tokens.groupBy("token").agg(F.sum("weight").alias("weight"), F.first("tokens").alias("tokens"))
             .where(F.col("weight") >= least_documents(min_documents)).select("token"))
    return (tokens.join(fixed, "token").groupBy("whole")
            .agg(F.first("tokens").alias("tokens"), F.count("*").alias("fixed"), F.bit_xor("token").alias("template"))
            .where("3 * fixed >= 2 * tokens").select("whole", "template"))


def recurring_lines(parsed: DataFrame, documents: DataFrame, min_documents: int) -> DataFrame:
    """The lines (``whole``) that are boilerplate."""
    several = parsed.groupBy("leaf").agg(F.min("text_hash").alias("a"), F.max("text_hash").alias("b")).where("a <> b").select("leaf")
    shared = stored(parsed.join(several, "leaf"))
    sharing = shared.select("text_hash").distinct()
    texts = stored(documents.select(F.xxhash64("text").alias("text_hash"), text_sketch(F.col("text")).alias("sketch"))
                   .dropDuplicates(["text_hash"]).join(sharing, "text_hash", "left_semi"))
    groups = near_copies(texts).withColumnRenamed("node", "text_hash")
    seen = shared.join(groups, "text_hash", "left").withColumn("document", F.coalesce("component", "text_hash"))
    seen = stored(seen.join(recurring(seen, "leaf", min_documents), "leaf"))
    same = stored(recurring(seen, "whole", min_documents))
    varied = seen.join(same, "whole", "left_anti")
    varied = stored(varied.join(recurring(varied, "leaf", min_documents), "leaf"))
    templates = stored(line_templates(varied, text_lines(documents), min_documents))
    kept = recurring(varied.join(templates, "whole"), "template", min_documents)
    return same.unionByName(templates.join(kept, "template").select("whole")).distinct()


def drop_recurring_lines(documents: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``documents`` (doc_id, text, any other columns) without lines of recurring templates.

    A template recurs in ``min_documents`` different documents, one of 50 words or more in two.

    Returns all columns, text without those lines, and ``dropped_lines``, the number of
    lines taken out, in place of any column of that name.  No row goes: a text made of
    nothing else becomes empty, and null and empty texts stay as they are.  Repeated rows
    are treated alike, and a document counts once with all its copies.
    """
    texts = documents.select("doc_id", "text").where("text <> ''")
    parsed = stored(parsed_lines(texts))
    dropped = (parsed.join(recurring_lines(parsed, texts, min_documents), "whole")
               .groupBy(F.col("doc_id").alias("id"), "text_hash").agg(F.collect_set("line").alias("out")))
    whole = documents.select(F.struct(*documents.columns).alias("row"))
    both = whole.join(dropped, F.col("row.doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("row.text") == F.col("text_hash")), "left")
    kept = F.filter(F.split("row.text", "\n"), lambda _, i: ~F.array_contains("out", i))
    text = F.when(F.col("out").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    return both.select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns if c != "dropped_lines"),
                       F.coalesce(F.size("out"), F.lit(0)).cast("long").alias("dropped_lines"))


def document_boilerplate(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without their boilerplate lines, and how many lines each lost."""
    return drop_recurring_lines(read_table(spark, base_dir, "documents").select("doc_id", "text"))
