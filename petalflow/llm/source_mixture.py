"""Sampling a corpus towards target shares of sources, languages and topics.

Iterative proportional fitting rakes the corpus's tokens, counted per combination of
source, language and topic, until each of the three marginals has its target share.
A combination's raked weight over its present one is how much it should gain or lose.
Scaled so that the wanted share of all tokens stays, it is the probability of keeping
each of its documents; combinations that would need more than they have stay whole.

Raking multiplies each combination by a factor for its source, one for its language and
one for its topic.  These factors are tables, and a round is a grouped sum over the
combinations for each of them, so any number of sources keep targets of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petalflow.llm.scratch_tables import stored
from petalflow.operators.running import join_on_keys
from petalflow.sources.tables import read_table

MARGINALS = ["source", "lang", "topic"]
#: Without a given target, shares are proportional to this power of the present tokens:
#: below 1, small sources gain on large ones.
TEMPER = 0.7
#: Rounds at most, and the distance of a share from its target at which they end.
ROUNDS, TOLERANCE = 40, 1e-7
#: Scales that are tried in one pass over the combinations, and passes.
SCALES, PASSES = 64, 5
#: Share of all tokens to keep.
KEEP = 0.5

#: Marks of a topic in a text, the first that fits; texts without any are general.
TOPIC_MARKS = {
    "legal": ["license", "rights reserved", "copyright"],
    "contact": ["@", " +1 "],
    "tabular": [" | ", "\t"],
}


def topic_of(text: Column) -> Column:
    topic = F.lit("general")
    for name, marks in reversed(TOPIC_MARKS.items()):
        fits = F.lit(False)
        for mark in marks:
            fits = fits | F.contains(text, F.lit(mark))
        topic = F.when(fits, F.lit(name)).otherwise(topic)
    return topic


def target_shares(cells: DataFrame, name: str, given: dict[str, float] | None) -> DataFrame:
    """(value, share) for the values of a marginal that have tokens; shares add up to one."""
    present = cells.groupBy(name).agg(F.sum("n").alias("n")).where("n > 0")
    if given:
        rows = cells.sparkSession.createDataFrame(list(given.items()), f"{name} string, share double")
        wanted = join_on_keys(present, rows, [name], "left").select(name, F.coalesce("share", F.lit(0.0)).alias("share"))
    else:
        wanted = present.select(name, F.pow("n", F.lit(TEMPER)).alias("share"))
    return wanted.crossJoin(wanted.agg(F.sum("share").alias("all"))).select(name, (F.col("share") / F.col("all")).alias("share"))  # one row


def rake(cells: DataFrame, targets: dict[str, dict[str, float]]) -> DataFrame:
    """``cells`` (source, lang, topic, n) with ``factor``: n times it has the target share along
    each marginal.

    Targets are shares by value; values without cells are left out and the rest scaled to
    one.  Where targets contradict the cells' gaps, the last rounds' compromise is kept.
    """
    cells = stored(cells.where("n > 0"))
    total = cells.agg(F.sum("n")).first()[0] or 1
    shares = {m: stored(target_shares(cells, m, targets.get(m))) for m in MARGINALS}
    factors = {m: shares[m].select(m, F.lit(1.0).alias(f"of_{m}")) for m in MARGINALS}

    def weighed() -> DataFrame:
        joined = cells
        for m in MARGINALS:
            joined = join_on_keys(joined, factors[m], [m])
        return joined.withColumn("factor", F.col("of_source") * F.col("of_lang") * F.col("of_topic"))

    before = float("inf")
    for _ in range(ROUNDS):
        worst = 0.0
        for m in MARGINALS:
            now = weighed().groupBy(m).agg((F.sum(F.col("n") * F.col("factor")) / total).alias("now"), F.first(f"of_{m}").alias("old"))
            step = stored(join_on_keys(now, shares[m], [m]).select(
                m, F.when(F.col("now") > 0, F.col("old") * F.col("share") / F.col("now")).otherwise(0.0).alias(f"of_{m}"),
                F.abs(F.col("now") - F.col("share")).alias("gap")))
            worst = max(worst, step.agg(F.max("gap")).first()[0] or 0.0)
            factors[m] = step.drop("gap")
        if worst < TOLERANCE or worst > 0.99 * before:  # met, or contradictory
            break
        before = worst
    return stored(weighed().select(*MARGINALS, "n", "factor"))


def with_probability(cells: DataFrame, keep: float) -> DataFrame:
    """Add ``probability`` to ``cells``: proportional to ``factor``, 1 at most, so that the share
    ``keep`` of all ``n`` is kept."""
    row = cells.agg(F.sum("n"), F.min(F.when(F.col("factor") > 0, F.col("factor"))), F.max("factor")).first()
    if not row[2]:
        return cells.withColumn("probability", F.lit(0.0))
    low, high = min(1.0, keep) / row[2] / 2, 1 / row[1]
    for _ in range(PASSES):
        scales = [low * (high / low) ** (k / SCALES) for k in range(SCALES + 1)]
        kept = cells.agg(*(F.sum(F.col("n") * F.least(F.lit(1.0), F.col("factor") * x)) for x in scales)).first()
        first = next((k for k, n in enumerate(kept) if n >= keep * row[0]), SCALES)
        low, high = scales[max(first - 1, 0)], scales[first]
    return cells.withColumn("probability", F.least(F.lit(1.0), F.col("factor") * high))


def with_keep_probability(documents: DataFrame, targets: dict[str, dict[str, float]] | None = None, keep: float = KEEP) -> DataFrame:
    """Add keep_probability and kept to ``documents`` (doc_id, source, lang, topic, tokens).

    ``targets`` may give shares by value for any of source, lang and topic; others are
    tempered.  Nulls are a value like any other.  The draw is a hash of the id, so a rerun
    keeps the same documents and repeated rows share their fate.  Documents without
    tokens have nothing to weigh and stay.
    """
    cells = documents.groupBy(*MARGINALS).agg(F.sum("tokens").alias("n"))
    table = with_probability(rake(cells, dict(targets or {})), keep).select(*(F.col(m).alias(f"_{m}") for m in MARGINALS), "probability")
    match = F.lit(True)
    for m in MARGINALS:
        match = match & documents[m].eqNullSafe(F.col(f"_{m}"))
    joined = documents.join(table, match, "left")
    probability = F.when(F.col("tokens") > 0, F.coalesce("probability", F.lit(1.0))).otherwise(1.0)
    draw = F.pmod(F.xxhash64(F.lit("mixture"), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    return joined.select(*(documents[c] for c in documents.columns), probability.alias("keep_probability"), (draw < probability).alias("kept"))


def with_topic_and_tokens(documents: DataFrame) -> DataFrame:
    """Add topic and tokens (words between single spaces; null and blank texts: 0)."""
    text = F.coalesce("text", F.lit(""))
    tokens = F.when(F.trim(text) == "", 0).otherwise(F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) + 1)
    return documents.withColumns({"topic": topic_of(text), "tokens": tokens.cast("long")})


def weigh_documents(documents: DataFrame, targets: dict[str, dict[str, float]] | None = None) -> DataFrame:
    """doc_id, source, lang, topic, tokens, keep_probability and kept for every row of
    ``documents`` (doc_id, text, source, lang)."""
    rows = with_topic_and_tokens(documents.select("doc_id", "text", "source", "lang")).drop("text")
    return with_keep_probability(rows, targets)


def sample_mixture(documents: DataFrame, targets: dict[str, dict[str, float]] | None = None, keep: float = KEEP) -> DataFrame:
    """The documents that the mixture keeps, with topic, tokens and keep_probability in
    place of any columns of these names."""
    added = ["topic", "tokens", "keep_probability"]
    others = F.struct(*(c for c in documents.columns if c not in added)).alias("others")
    rows = with_topic_and_tokens(documents.select("doc_id", "text", "source", "lang", others)).drop("text")
    return with_keep_probability(rows, targets, keep).where("kept").select("others.*", *added)


def document_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training mixture: which documents stay so that no source, language or topic dominates."""
    return weigh_documents(read_table(spark, base_dir, "documents"))
