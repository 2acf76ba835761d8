"""Personal data in texts: contact and payment details, credentials, identity numbers, addresses, names.

The first four have a fixed form and are found by pattern.  Credentials, identity
numbers, street addresses and names have none.  For each of these kinds a broad pattern
proposes spans, and three weak labelers vote on every one: its form (regex), known words
(gazetteer), and what stands before it (context).  Expectation-maximisation estimates
from the votes alone how reliable each labeler is and how likely each span is personal;
a logistic classifier over the votes and the span's own statistics learns these
likelihoods and takes the final decision.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from petalflow.llm.scratch_tables import stored
from petalflow.sources.tables import read_table

# A match can start only where a run of its first characters starts, or where the
# last match ended; saying so keeps long runs from being tried at every character.
# Shorter digit runs than a card's are passed over, as most numbers in a text are such.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?+[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A character that every match has, to skip most texts quickly.
SIGNS = {"email": "@", "ip": ".", "card": None, "phone": "+"}
CREDENTIAL_WORDS = ["access", "api", "auth", "bearer", "credential", "key", "passphrase", "passwd", "password", "pin",
                    "pwd", "secret", "token"]
STREET_WORDS = ["Avenue", "Ave", "Boulevard", "Blvd", "Close", "Court", "Crescent", "Drive", "Highway", "Lane", "Parkway",
                "Place", "Plaza", "Road", "Rd", "Square", "Street", "St", "Terrace", "Way"]
FIRST_NAMES = ["Alice", "Andrew", "Anna", "Anthony", "Barbara", "Carlos", "Charles", "Daniel", "David", "Elizabeth", "Emily",
               "Emma", "George", "Hans", "James", "Jane", "Jean", "Jennifer", "John", "Jose", "Joseph", "Juan", "Karen", "Laura",
               "Linda", "Maria", "Mark", "Mary", "Michael", "Mohammed", "Nancy", "Patricia", "Paul", "Peter", "Pierre", "Richard",
               "Robert", "Sarah", "Susan", "Thomas", "Wei", "William"]
CONTEXT_CHARS = 32


class Kind(NamedTuple):
    """A kind of span without a fixed form: the pattern that proposes it, a quick test for texts that
    can hold one, and the labelers' patterns.  ``form`` reads the span, a line feed and what follows;
    ``word`` reads what stands before, a line feed and the span; ``context`` reads what stands before."""

    candidate: str
    sign: str
    form: str
    word: str
    context: str


_SECRET = rf"(?i:{'|'.join(CREDENTIAL_WORDS)})"
KINDS = {
    # A web token in three parts, whatever is assigned to a credential word, or a long token with a digit.
    "credential": Kind(
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++"
        rf"|(?<=[=:]|[=:][ \"']|[=:] [\"'])(?<={_SECRET}[\"']{{0,1}} {{0,1}}[=:] {{0,1}}[\"']{{0,1}})[^\s\"'<>,;=:]{{6,}}+"
        r"|(?<![A-Za-z0-9_+/.@-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{12,}+(?![.@][A-Za-z0-9])",
        "[0-9=:]|eyJ",
        r"\A(?:eyJ[^\n]*\.|(?=[^\n]*[0-9])(?=[^\n]*[A-Za-z])(?![^\n]*[A-Za-z]{8})[^\n]{16,})",
        rf"{_SECRET}[\s\"'=:]*\n[^\n]*\z", r"[=:]\s*[\"']?\z"),
    "id_number": Kind(
        r"(?<![A-Za-z0-9-])(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{1,2}[0-9]{6,9}[A-Z]?)(?![A-Za-z0-9-])", "[0-9]{4}",
        r"\A(?!000|666|9|[0-9]{3}-00|[0-9-]{7}0000)[0-9]{3}-",
        r"(?i)(?:\bssn|social security|passport|national id|identity|tax id|\bid (?:card|number|no))[^\n]*\n[^\n]*\z",
        r"(?i)(?:[:#=]|\bis|\bno\.?|\bnumber)\s*\z"),
    "address": Kind(
        r"(?<![A-Za-z0-9.,-])[0-9]{1,5}[A-Za-z]? (?:[A-Z][\p{L}'-]++ ){0,3}[A-Z][\p{L}'-]++", "[0-9] ?[A-Za-z]? [A-Z]",
        r"\A[^\n]*\n\.?,? *(?:[A-Z][\p{L}]+|[0-9]{5}|(?i:apt|suite|flat))", rf" (?:{'|'.join(STREET_WORDS)})\z",
        r"(?i)(?:\baddress|\bat|\blives?|\blived|\bto|\bresid\w+)(?: (?:is|at|in))?[:,]?\s*\z"),
    "name": Kind(
        r"(?<![\p{L}0-9.'-])[A-Z][\p{Ll}]++ (?:[A-Z]\. )?[A-Z][\p{L}'-]++(?! [A-Z])", r"[A-Z]\p{Ll}++ [A-Z]",
        r"\A[^\n]*\n(?:,? (?:of|at|born|lives|living|aged)\b|, [0-9])", rf"\n(?:{'|'.join(FIRST_NAMES)}) [^\n]*\z",
        r"(?:(?i:\bname(?: is)?|\bcontact|\bpatient|\bcustomer|\bdear|\bsigned)|\bM(?:r|rs|s)\.?|\bDr\.?):?\s*\z"),
}
VOTES = ["by_form", "by_word", "by_context"]
FEATURES = [*VOTES, "size", "digits"]
SPAN = "array<struct<start:int,end:int,value:string>>"


def located(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches with their code point offsets (end exclusive)."""
    found = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"), F.split(text, pattern, -1).alias("gap"))

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.length(x["value"])
        span = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"))
        return F.when(x["value"].isNull(), state).otherwise(
            F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans")))

    return F.aggregate(found, F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans")), add, lambda s: s["spans"])


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits ends in its check digit."""
    numbers = F.transform(F.split(F.reverse(digits), ""), lambda d: d.try_cast("int"))
    doubled = F.transform(numbers, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+", "").rlike(r"\A(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])\z"))
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def pattern_spans(text: Column, kind: str) -> Column:
    sign = SIGNS[kind]
    present = F.contains(text, F.lit(sign)) if sign else F.lit(True)
    if kind != "email":
        present = present & text.rlike("[0-9]")
    return F.when(present, F.filter(located(text, PATTERNS[kind]), lambda s: is_valid(kind, s["value"]))).otherwise(F.array().cast(SPAN))


def voted_spans(text: Column, kind: str) -> Column:
    """Spans that may be of the kind, the labelers' votes on each, and its statistics."""
    rule = KINDS[kind]

    def judge(s: Column) -> Column:
        before = F.substring(text, F.greatest(F.lit(1), s["start"] - CONTEXT_CHARS + 1), F.least(s["start"], F.lit(CONTEXT_CHARS)))
        after = F.substring(text, s["end"] + 1, F.lit(CONTEXT_CHARS))
        before, after = (F.translate(x, "\n", " ") for x in (before, after))
        value, size = s["value"], F.length(s["value"])
        share = F.length(F.regexp_replace(value, "[^0-9]", "")) / size
        votes = {
            "by_form": F.concat(value, F.lit("\n"), after).rlike(rule.form),
            "by_word": F.concat(before, F.lit("\n"), value).rlike(rule.word),
            "by_context": before.rlike(rule.context),
        }
        return F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                        *(v.cast("int").alias(k) for k, v in votes.items()),
                        F.least(F.floor(F.log2(size)), F.lit(8)).cast("int").alias("size"), F.round(share * 4).cast("int").alias("digits"))

    none = F.array().cast(f"array<struct<kind:string,start:int,end:int,{','.join(f'{c}:int' for c in FEATURES)}>>")
    return F.when(text.rlike(rule.sign), F.transform(located(text, rule.candidate), judge)).otherwise(none)


def estimate_reliability(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Likelihood of a credential for each vote pattern, by expectation-maximisation.

    ``patterns`` counts each combination of votes (2^3 at most).  Labelers are taken to
    err independently; to begin with, each is right four times out of five.
    """
    n = len(VOTES)
    share, hit, false = 0.5, [0.8] * n, [0.2] * n
    likely: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        for votes, _ in patterns:
            yes, no = share, 1 - share
            for k, v in enumerate(votes):
                yes *= hit[k] if v else 1 - hit[k]
                no *= false[k] if v else 1 - false[k]
            likely[votes] = yes / (yes + no)
        good = sum(likely[v] * c for v, c in patterns)
        bad = sum((1 - likely[v]) * c for v, c in patterns)
        share = (good + 1) / (good + bad + 2)
        hit = [(sum(likely[v] * c * v[k] for v, c in patterns) + 1) / (good + 2) for k in range(n)]
        false = [(sum((1 - likely[v]) * c * v[k] for v, c in patterns) + 1) / (bad + 2) for k in range(n)]
    return likely


def span_classifiers(spans: DataFrame) -> dict[str, list[float]]:
    """Intercept and weights over FEATURES for each kind that has any span.

    Spans are counted per combination of votes and statistics (under 1,500 a kind), so both
    the estimates and the training data are small whatever the corpus."""
    cells: dict[str, list[Row]] = {}
    for row in spans.groupBy("kind", *FEATURES).count().collect():
        cells.setdefault(row["kind"], []).append(row)
    return {kind: fit_classifier(spans.sparkSession, rows) for kind, rows in sorted(cells.items())}


def fit_classifier(spark: SparkSession, cells: list[Row]) -> list[float]:
    counts: dict[tuple[int, ...], int] = {}
    for row in cells:
        votes = tuple(row[v] for v in VOTES)
        counts[votes] = counts.get(votes, 0) + row["count"]
    likely = estimate_reliability(sorted(counts.items()))
    examples = [(*(float(r[f]) for f in FEATURES), label, r["count"] * (p if label else 1 - p))
                for r in cells for label, p in ((1.0, likely[tuple(r[v] for v in VOTES)]), (0.0, likely[tuple(r[v] for v in VOTES)]))]
    data = spark.createDataFrame(examples, ", ".join(f"{c} double" for c in [*FEATURES, "label", "weight"])).coalesce(1)
    model = LogisticRegression(weightCol="weight", regParam=0.001).fit(
        VectorAssembler(inputCols=FEATURES, outputCol="features").transform(data))
    return [model.intercept, *model.coefficients.toArray().tolist()]


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Personal data in every row of ``documents`` (doc_id, text).

    Returns doc_id and, per kind, an array of (start, end, value) spans in code points for
    email, ip, card and phone, and of (start, end) for the KINDS that the classifiers add
    outside the others.  Null and empty texts have none.  Rows repeat as they come; other
    columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    found = stored(documents.select("doc_id", *(pattern_spans(text, k).alias(k) for k in PATTERNS),
                                    F.concat(*(voted_spans(text, k) for k in KINDS)).alias("voted")))
    weights = span_classifiers(found.select(F.explode("voted").alias("t")).select("t.*"))
    fixed = F.concat(*PATTERNS)

    def added(kind: str) -> Column:
        def accepted(t: Column) -> Column:
            intercept, *slopes = weights[kind]
            score = sum((t[name] * slope for name, slope in zip(FEATURES, slopes)), F.lit(intercept))
            return (t["kind"] == kind) & (score > 0) & ~F.exists(fixed, lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"]))

        if kind not in weights:
            return F.array().cast("array<struct<start:int,end:int>>")
        return F.transform(F.filter("voted", accepted), lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end")))

    return found.select("doc_id", *PATTERNS, *(added(k).alias(k) for k in KINDS))


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document holds personal data, for redaction before training."""
    found = find_personal_data(read_table(spark, base_dir, "documents"))

    def placed(kind: str) -> Column:
        return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    def listed(kinds: list[str]) -> Column:
        return F.array_join(F.concat(*map(placed, kinds)), ",")

    return found.select("doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in PATTERNS),
                        F.sha2(listed([*PATTERNS]), 256).alias("base_sha256"), listed([*PATTERNS, *KINDS]).alias("spans"),
                        *(F.size(k).cast("long").alias(f"n_{k}") for k in KINDS))
