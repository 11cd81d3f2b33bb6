"""Personal data in texts: fixed patterns, and further identifiers found by their context.

Emails, IP addresses, card and phone numbers that match fixed patterns are the seeds.  The words and
shapes around them become lexical patterns.  A graph joins patterns with the values seen in them; its
scores are computed in a few rounds: a pattern is as good as the values it holds, and a value as good as
its patterns.  Values that only confident patterns hold are reported too, although no fixed pattern
matches them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carechain.session import cut_lineage

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "[A-Za-z0-9._%+-]"
# Possessive repeats and look-behinds only keep the search linear; the matches are those of the plain patterns.
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A match of these kinds holds this sign, and a match of any kind a digit or an at sign.
SIGNS = {"email": "@", "phone": "+"}
# Runs with a digit or an at sign: what an identifier can look like.
IDENTIFIER = r"(?<![^\s\x22'(<\[=,;|])[^\s\x22'()<>\[\]=,;|]*?[0-9@][^\s\x22'()<>\[\]=,;|]*+"
ROUNDS = 3
LEAST_CONFIDENCE = 0.8
LEAST_SUPPORT = 5.0      # added to a pattern's count: few sightings are no proof


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a digit string passes the Luhn check."""
    places = F.sequence(F.lit(1), F.length(digits))
    digit = lambda k: F.substring(F.reverse(digits), k, F.lit(1)).cast("int")
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    return F.pmod(F.aggregate(places, F.lit(0), lambda s, k: s + F.when(k % 2 == 0, doubled(digit(k))).otherwise(digit(k))), F.lit(10)) == 0


def _valid(kind: Column, value: Column) -> Column:
    digits = _digits(value)
    # Leading zeros don't count; a part may be too long for a number type.
    parts = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=.)", ""))
    small = F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
    return (F.when(kind == "ip", small)
            .when(kind == "card", F.length(digits).between(16, 19) & luhn(digits))
            .when(kind == "phone", F.length(digits).between(8, 15)).otherwise(True))


def matches(docs: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Leftmost non-overlapping matches of each pattern: (doc_id, kind, value, start, end, left), code points.

    ``left`` is the text before the match, up to 40 characters.  A document without a match gives one row
    whose kind is null.  Positions are running sums over the pieces between matches.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = [F.struct(
        F.lit(kind).alias("kind"),
        F.when(F.contains(text, F.lit(SIGNS.get(kind, ""))), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).alias("values")) for kind, pattern in patterns.items()]
    found = F.when(text.rlike("[0-9@]"), F.filter(F.array(*found), lambda m: F.size(m["values"]) > 0))
    by_kind = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), text.alias("text"), found.alias("found")).select(
        "doc_id", "row", "text", F.explode_outer("found").alias("m"))
    # Only a text with matches of a kind is searched again, for what lies between them.
    between = F.coalesce(*[F.when(F.col("m.kind") == kind, F.split("text", pattern, -1)) for kind, pattern in patterns.items()])
    gaps = F.transform(between, lambda p: F.struct(F.length(p).alias("gap"), F.right(p, F.lit(40)).alias("left")))
    pieces = by_kind.select("doc_id", "row", F.col("m.kind").alias("kind"), F.col("m.values").alias("values"), gaps.alias("gaps")).select(
        "doc_id", "row", "kind", F.posexplode_outer(F.arrays_zip("gaps", "values")))
    so_far = Window.partitionBy("row", "kind").orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    size = F.length("col.values")
    end = F.sum(F.col("col.gaps.gap") + F.coalesce(size, F.lit(0))).over(so_far)
    return (pieces.withColumn("end", end).filter(F.col("kind").isNull() | F.col("col.values").isNotNull())
            .select("doc_id", "kind", F.col("col.values").alias("value"), (F.col("end") - size).alias("start"), "end", F.col("col.gaps.left").alias("left")))


def _lexical(left: Column, value: Column) -> Column:
    """The lexical patterns of an occurrence: the words before it, alone and with its shape."""
    words = F.filter(F.split(F.lower(left), r"[^\p{L}]+"), lambda w: w != "")
    before = F.array_join(F.slice(F.concat(F.array(F.lit("-"), F.lit("-")), words), -2, 2), " ")
    last = F.element_at(F.concat(F.array(F.lit("-")), words), -1)
    shape = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, r"\p{L}+", "a"), "[0-9]+", "9"), r"(.)\1+", "$1")
    return F.array(F.concat(F.lit("2:"), before), F.concat(F.lit("1:"), last, F.lit(" "), shape))


def discover(seeds: DataFrame, others: DataFrame, rounds: int = ROUNDS, least: float = LEAST_CONFIDENCE) -> DataFrame:
    """Rows of ``others`` that confident patterns hold: (doc_id, kind, start, end).

    ``seeds`` and ``others`` have (doc_id, kind, value, start, end, left); the kind of ``others`` is ignored.
    A value's score for a kind is 1 for seeds and starts at 0 for others.  Each round sets a pattern's
    score to the mean of its values, and a new value's to the mean over all its occurrences, each as good
    as its best pattern; one without a confident pattern counts as 0.
    """
    seen = seeds.select("value", "left", F.col("kind").alias("seed")).unionByName(
        others.select("value", "left", F.lit(None).cast("string").alias("seed")))
    graph = cut_lineage(seen.select("value", "seed", _lexical(F.col("left"), F.col("value")).alias("patterns"))
                        .groupBy("value", "seed", "patterns").agg(F.count(F.lit(1)).alias("n"))
                        .select("value", "seed", "n", F.xxhash64("patterns").alias("context"), F.explode("patterns").alias("pattern")))
    totals = graph.groupBy("pattern").agg(F.sum("n").alias("total"))
    occurrences = others.groupBy("value").agg(F.count(F.lit(1)).alias("seen"))
    # Only patterns that some seed has can reach a score.
    scores = graph.filter("seed is not null").select("value", F.col("seed").alias("kind"), F.lit(1.0).alias("score")).distinct()
    reached = None
    for _ in range(rounds):
        known = scores if reached is None else scores.unionByName(reached)
        part = F.xxhash64("value").alias("part")
        rated = (graph.select("*", part).join(known.select("*", part), ["part", "value"]).groupBy("pattern", "kind")
                 .agg(F.sum(F.col("n") * F.col("score")).alias("held")).join(totals, "pattern")
                 .select("pattern", "kind", (F.col("held") / (F.col("total") + LEAST_SUPPORT)).alias("rating"))
                 .filter(F.col("rating") > 0.1))
        spread = F.xxhash64("pattern").alias("part")
        reached = cut_lineage(graph.filter("seed is null").select("*", spread).join(rated.select("*", spread), ["part", "pattern"])
                              .groupBy("value", "kind", "context", "n").agg(F.max("rating").alias("rating"))
                              .groupBy("value", "kind").agg(F.sum(F.col("n") * F.col("rating")).alias("held"))
                              .join(occurrences, "value").select("value", "kind", (F.col("held") / F.col("seen")).alias("score")))
    best = reached.filter(F.col("score") >= least).groupBy("value").agg(F.max_by("kind", F.struct("score", "kind")).alias("kind"))
    part = F.xxhash64("value").alias("part")
    return others.select("doc_id", "value", "start", "end", part).join(best.select("*", part), ["part", "value"]).select(
        "doc_id", "kind", "start", "end")


def find_personal_data(docs: DataFrame, rounds: int = ROUNDS, least: float = LEAST_CONFIDENCE) -> DataFrame:
    """(doc_id, base, spans) for every document of ``docs`` (doc_id, text).

    ``base`` and ``spans`` are array<struct<order, start, end, kind>>, sorted: the matches of the fixed
    patterns, and those with the discovered identifiers.  ``order`` is the kind's place in ``KINDS``;
    positions count code points and the end is exclusive.  Matches that fail their check (address parts,
    digit count, Luhn) are dropped.  A null text is empty and has no spans.  Rows that repeat a doc_id
    are one document with the spans of all.
    """
    base_kinds = [k for k in PATTERNS]
    found = cut_lineage(matches(docs, PATTERNS | {"other": IDENTIFIER}))
    seeds = found.filter(F.col("kind").isin(base_kinds)).filter(_valid(F.col("kind"), F.col("value")))
    # An identifier that overlaps a seed of its document is known already.
    spots = seeds.select("doc_id", "start", "end", F.lit(True).alias("is_seed")).unionByName(
        found.filter("kind = 'other'").select("doc_id", "start", "end", F.lit(False).alias("is_seed"), "value", "left"), allowMissingColumns=True)
    before = Window.partitionBy("doc_id").orderBy("start", F.desc("is_seed")).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("doc_id").orderBy("start", F.desc("is_seed")).rowsBetween(1, Window.unboundedFollowing)
    seed_end, seed_start = F.when(F.col("is_seed"), F.col("end")), F.when(F.col("is_seed"), F.col("start"))
    others = spots.withColumn("reached", F.max(seed_end).over(before)).withColumn("next", F.min(seed_start).over(after)).filter(
        ~F.col("is_seed") & (F.coalesce("reached", F.lit(0)) <= F.col("start")) & (F.coalesce("next", F.col("end")) >= F.col("end")))
    new = discover(seeds, others, rounds, least)

    order = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind")).cast("int")
    spans = (found.select("doc_id").distinct().withColumn("kind", F.lit(None).cast("string"))
             .unionByName(seeds.select("doc_id", "kind", "start", "end", F.lit(True).alias("fixed")), allowMissingColumns=True)
             .unionByName(new.select("doc_id", "kind", "start", "end", F.lit(False).alias("fixed"))))
    span = F.struct(order.alias("order"), "start", "end", "kind")
    return spans.groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("kind").isNotNull() & F.col("fixed"), span))).alias("base"),
        F.array_sort(F.collect_list(F.when(F.col("kind").isNotNull(), span))).alias("spans"))
