"""Search patterns with wildcards, escapes, accents and NULLs, batch against one-at-a-time."""

from carechain.operators import reports
from carechain.sources.tables import SCHEMAS

from .helpers import make_snapshot

B = "\\"
BUSINESSES = [
    ("Acme 100% Supply", "Hospital", "1 Main St", "Atlanta", "GA", "30301", 3, None, None),
    ("Beta_Care", "Manufacturer", "2 Elm St", "Macon", "GA", "31201", None, None, 10),
    ("Cé Clinic", "Hospital", None, "Austin", "TX", "73301", 2, None, None),
    ("Back" + B + "slash Med", None, "4 Mill Rd", "ATLANTA", None, "02101", None, None, None),
    ("ab", "Hospital", "5 Oak", "Boston", "MA", None, 1, None, None),
]
SEARCHES = [
    (1, "name", "100%"), (2, "name", "100" + B + "%"), (3, "name", "a_c"), (4, "name", "beta" + B + "_"),
    (5, "name", "é"), (6, "name", "e"), (7, "name", B + "s"), (8, "name", B + B), (9, "city", "atl"),
    (10, "street", "st"), (11, "zip", "1_0"), (12, None, "x"), (13, "bogus", None), (14, "city", None),
    (15, "state", ""), (16, "name", "%"), (17, "name", "___"), (18, "name", "B"), (19, "name", "b" + B),
]


def test_batch_matches_single_searches(spark):
    snap = make_snapshot(spark, business=BUSINESSES)
    searches = spark.createDataFrame(SEARCHES, "seq long, search_parameter string, search_value string")
    got = sorted(tuple(r) for r in reports.business_search_batch(snap, searches).collect())
    want = sorted((seq, r["name"]) for seq, p, v in SEARCHES
                  for r in reports.business_search(snap, p, v).collect())
    assert got == want
    by_seq = {}
    for seq, name in got:
        by_seq.setdefault(seq, set()).add(name)
    assert by_seq[2] == {"Acme 100% Supply"}
    assert by_seq[4] == {"Beta_Care"}
    assert by_seq[5] == {"Cé Clinic"} and "Cé Clinic" not in by_seq.get(6, set())
    assert by_seq[8] == {"Back" + B + "slash Med"}
    assert by_seq[12] == {b[0] for b in BUSINESSES} and by_seq[13] == {b[0] for b in BUSINESSES}
    assert 14 not in by_seq
    assert by_seq[9] == {"Acme 100% Supply", "Back" + B + "slash Med"}
    assert SCHEMAS["business"].names[0] == "name"


def _brute_like(text, value):
    """Reference matcher: '%' + value + '%', backslash escapes, case folded by lower()."""
    import re
    if text is None or value is None:
        return None
    out, i = [], 0
    while i < len(value):
        c = value[i]
        if c == "\\":
            if i + 1 < len(value):
                out.append(re.escape(value[i + 1].lower()))
                i += 2
                continue
            out.append(re.escape("\\"))
        elif c == "%":
            out.append(".*")
        elif c == "_":
            out.append(".")
        else:
            out.append(re.escape(c.lower()))
        i += 1
    return re.fullmatch(".*" + "".join(out) + ".*", text.lower(), re.DOTALL) is not None


def test_patterns_match_brute_force(spark):
    from hypothesis import given, settings, HealthCheck
    from hypothesis import strategies as st

    from carechain.functions.columns import contains_pattern

    alphabet = st.sampled_from(["a", "B", "é", "%", "_", "\\", " ", "x"])
    pairs = st.lists(st.tuples(st.text(alphabet, max_size=6), st.text(alphabet, max_size=4)), min_size=1,
                     max_size=40)

    @settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
    @given(rows=pairs)
    def check(rows):
        df = spark.createDataFrame(rows, "t string, v string")
        got = [r[0] for r in df.select(contains_pattern("t", "v")).collect()]
        assert got == [_brute_like(t, v) for t, v in rows], rows

    check()
