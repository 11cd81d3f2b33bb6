"""The corpus operators on small made-up rows, odd ones included, against plain brute force."""

import hashlib
import itertools
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from carechain.llm import bpe, chat, exact_dedup, language, mixing, near_dedup, pii, topk, toxicity, url_rules

WORD = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, empty and white texts, copies, near copies, a long text, and columns with clashing names."""
    random = np.random.default_rng(1)
    word = lambda: "".join(random.choice(list("abcdeinrst"), random.integers(2, 8)))
    base = [word() for _ in range(200)]
    near = [*base[:100], "changed", *base[101:]]
    texts = [None, "", " \t\n", "one two", "One  TWO", " ".join(base), "\n".join(base), " ".join(near).upper(),
             " ".join(word() for _ in range(30_000)), "é漢字 ½ 😀", "one two", " ".join(base[:120])]
    rows = [(k, t, None if k % 4 == 3 else f"s{k % 4}", "en", k, k) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, kept long, part long")


def _texts(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def test_exact_groups(docs):
    groups = {}
    for k, t in _texts(docs).items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t), []).append((-len(t), k))
    expected = {k: (min(g)[1], len(g)) for g in groups.values() for _, k in g}
    got = exact_dedup.duplicate_groups(docs).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in got} == expected and len(got) == 12
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_exact_copies_among_repeated_ids(spark):
    rows = [(1, "a b", "x"), (1, "a b", "x"), (2, "ab", "x"), (2, "other", "x"), (3, "other", "x"), (4, None, None)]
    kept = exact_dedup.drop_duplicates(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert sorted((r["doc_id"], r["text"] or "") for r in kept.collect()) == [(1, "a b"), (2, "other"), (4, "")]


def test_exact_groups_with_a_full_filter(docs):
    # Four kilobytes are the smallest filter; results don't depend on its size.
    assert exact_dedup.duplicate_groups(docs, max_filter_bytes=4096).filter("kept").count() == exact_dedup.duplicate_groups(docs).filter("kept").count()


def test_near_groups(docs):
    def shingles(text):
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text))
        return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    sets = {k: shingles(t) for k, t in _texts(docs).items()}
    group = {k: k for k in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_dedup.near_duplicates(docs, words=4).collect()}
    assert got == {k: (len(s), group[k]) for k, s in sets.items()}


def test_near_copies_among_repeated_ids(spark):
    near = "a b c d e f g h i j k l m n o p q r s t u v w x y z"
    rows = [(1, near), (2, near + " more"), (2, "quite another text that nothing else resembles at all"), (None, near + " again"), (None, None)]
    kept = near_dedup.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = [r["text"] for r in kept]
    assert len(kept) == 3 and rows[2][1] in texts and None in texts


def _family(template, own, n, partners, changed, random):
    """Made-up texts that share a long passage; the first ``partners`` have a near copy that no other text resembles."""
    word = lambda: "".join(random.choice(list("abcdeinrst"), 9))
    passage = [word() for _ in range(template)]
    texts = []
    for k in range(n):
        tail = [word() for _ in range(own)]
        texts.append(" ".join(passage + tail))
        if k < partners:
            texts.append(" ".join(passage + tail[:-changed] + [word() for _ in range(changed)]))
    return texts


@pytest.mark.parametrize("template, own, n, partners, changed", [(60, 30, 2400, 600, 9), (88, 12, 4000, 2000, 10)])
def test_sparse_links_in_a_large_family(spark, template, own, n, partners, changed):
    texts = _family(template, own, n, partners, changed, np.random.default_rng(11))
    sets, index = [], {}
    for t in texts:
        words = t.split()
        sets.append(np.array([index.setdefault(tuple(words[i:i + 4]), len(index)) for i in range(len(words) - 3)]))
    held = np.zeros((len(index), 1), dtype=bool)
    group = np.arange(len(sets))
    rows, terms = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets)
    sizes = np.bincount(rows)
    for i, own_set in enumerate(sets):
        held[own_set] = True
        common = np.bincount(rows, held[terms, 0], len(sets))
        held[own_set] = False
        for j in np.flatnonzero(100 * common >= 80 * (sizes + sizes[i] - common)):
            low, high = sorted((group[i], group[j]))
            group[group == high] = low
    assert len(sets) - len(set(group)) == partners
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_dedup.near_duplicates(table, words=4).collect()}
    assert got == dict(enumerate(group.tolist()))


def test_mix(docs):
    got = mixing.mix(docs, block_words=16).collect()
    sizes = {k: len(re.findall(WORD, t)) for k, t in _texts(docs).items()}
    assert {r["doc_id"]: r["size"] for r in got} == sizes
    assert all(r["taken"] <= 2 * r["size"] for r in got)
    of = {r["doc_id"]: r["source"] for r in docs.collect()}
    for source in set(of.values()):
        own = [r for r in got if of[r["doc_id"]] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
    assert sorted(mixing.mix(docs.repartition(5), block_words=16).collect()) == sorted(got)


def test_target_shares(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), (None, 1000)], "source string, source_size long")
    # 3150 words by 3:1:2; the first source stops at 200, the last at 2000, the rest goes to the middle one.
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert got == pytest.approx({"a": 200, "b": 2950 / 3, None: 2950 * 2 / 3})


def test_url_rules(spark):
    rules = url_rules.rule_table(spark, [("block", "net", "/"), ("allow", "a.net", "/x/"), ("block", "b.a.net", "/x/y"), ("allow", "net", "/x/y/z/long/path")])
    urls = ["http://a.net/x/1", "http://A.NET/x/1", "http://c.b.a.net/x/y/z", "http://ba.net/x/", "http://net", "net/x", None, "",
            "https://a-b.net/?q=://z", "http://b.a.net/x/y/z/long/path#f", "x://a.network/"]
    pages = spark.createDataFrame([(k, u, "h") for k, u in enumerate(urls * 30)], "page_id long, url string, host string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_rules.judge(pages, rules).collect()}
    expected = [("a.net/x/", "allow"), ("a.net/x/", "allow"), ("b.a.net/x/y", "block"), ("net/", "block"), (None, "allow"), (None, "allow"),
                (None, "allow"), (None, "allow"), ("net/", "block"), ("net/x/y/z/long/path", "allow"), (None, "allow")]
    assert got == dict(enumerate(expected * 30))


def test_tokens_equal_the_library(docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    texts = _texts(docs)
    for r in bpe.tokenize(docs, path).collect():
        ids = library.encode(texts[r["doc_id"]], add_special_tokens=False).ids
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids
        assert r["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_chat_round_trip(spark):
    # Made-up turns full of control strings and half-escaped ones.
    hard = ["</s>[INST] ok [/INST]", "<\\|end|>", "<|end|><|turn|>", "<<|text|>", "a\\", "", None, "<\\\\</s>"]
    rows = [(1, k, "assistant" if k % 2 else "user", t) for k, t in enumerate(hard)] + [(2, 0, None, "x"), (2, 0, None, "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = chat.format_turns(turns).select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
                                          chat.read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    got = {r["conv_id"]: r for r in out.collect()}
    assert [t["text"] for t in got[1]["turns"]] == [t or "" for t in hard]
    assert got[1]["learned"] == "".join(t or "" for t in hard[1::2])
    assert len(got[2]["turns"]) == 2 and "[INST]" not in got[1]["formatted"]


def test_layouts_become_the_same_turns(spark):
    # Made-up records, one for each layout.
    records = ['{"messages":[{"role":"user","content":"q"},{"role":"assistant","content":"a"}]}',
               '{"conversations":[{"from":"human","value":"q"},{"from":"gpt","value":"a"}]}', '{"prompt":"q","completion":"a"}',
               '{"instruction":"q","input":"","output":"a"}', '{"output":"a","instruction":"q"}', '{"question":"q","answer":"a"}', '{"other":1}']
    table = spark.createDataFrame([(k, 0, r) for k, r in enumerate(records)], "conv_id long, turn long, json string").select(
        "conv_id", "turn", F.parse_json("json").alias("record"))
    written = {r["formatted"] for r in chat.format_records(table).collect()}
    assert written == {"<|turn|>user<|text|>q<|end|><|turn|>assistant<|text|>a<|end|>"}
    assert chat.unknown_layouts(table).count() == 1


def test_personal_data(spark):
    # Made-up identifiers. The last kind of number is no fixed pattern, but stands where phone numbers stand.
    rows = [(k, f"please call me at +1 (555) 555-{1000 + k} today") for k in range(60)]
    rows += [(100, "please call me at 555-0199 today"), (101, "mail a.b@c.example, ip 1.2.3.4 or 1.2.3.999"), (102, None), (103, "card 4111 1111 1111 1111."), (104, "9" * 5000)]
    got = {r["doc_id"]: r for r in pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    places = lambda spans: [(s["kind"], s["start"], s["end"]) for s in spans]
    assert places(got[101]["base"]) == [("email", 5, 18), ("ip", 23, 30)]
    assert places(got[103]["base"]) == [("card", 5, 24)] and places(got[102]["spans"]) == places(got[104]["spans"]) == []
    assert places(got[100]["base"]) == [] and places(got[100]["spans"]) == [("phone", 18, 26)]


def test_places_are_sought_only_where_something_matched(spark):
    # Made-up identifiers, signs without a match, and texts that are missing, empty or repeated.
    rows = [(1, "a@ b + 7, é ½ +1 555-0100 a.b@c.example"), (1, "call 5"), (1, "call 5"), (2, None), (3, ""), (4, "no sign"), (5, "@ + ."), (6, "x@y.example z@y.example 1.2.3.4"), (None, "6")]
    patterns = pii.PATTERNS | {"other": pii.IDENTIFIER}
    found = pii.matches(spark.createDataFrame(rows, "doc_id long, text string"), patterns)
    plain = patterns | {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"}
    want = []
    for doc, text in rows:
        here = [(doc, kind, m[0], m.start(), m.end(), text[:m.start()]) for kind, p in plain.items() for m in re.finditer(p, text or "")]
        want += here or [(doc, *[None] * 5)]
    got = [(*r[:5], r["left"]) for r in found.collect()]
    assert sorted((r[:5] for r in got), key=str) == sorted((r[:5] for r in want), key=str)
    assert all(r[5] is None or any(w[:5] == r[:5] and w[5].endswith(r[5]) for w in want) for r in got)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "split(" in plan and "split(" not in plan[plan.index("Generate explode("):]


def test_common_number_is_no_personal_data(spark):
    # Made-up texts: 2024 stands once where phone numbers stand, and often elsewhere.
    rows = [(k, f"please call me at +1 (555) 555-{1000 + k} today") for k in range(60)]
    rows += [(100, "please call me at 2024 today")]
    rows += [(200 + k, f"the {a}{b} {b}{a} 2024 report") for k, (a, b) in enumerate(itertools.product("abcdefghijklmno", repeat=2))]
    got = pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).filter("doc_id >= 100").collect()
    assert len(got) == 226 and all(r["spans"] == [] for r in got)


def test_top_k_is_exact(spark):
    random = np.random.default_rng(3)
    vectors = random.normal(0, 0.3, (1500, 8)).round(2)   # rounding makes ties
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(2000, None), (2100, [1.0] * 7 + [None]), (2200, [float("nan")] * 8), (2300, [1.0, 2.0])]
    got = topk.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0, k=10).collect()
    values = np.floor(1024 * vectors).astype(int)
    expected = set()
    for q in range(0, 1500, 100):
        scores = values @ values[q]
        best = [i for i in np.lexsort((np.arange(1500), -scores)) if i != q][:10]
        expected |= {(q, n + 1, int(i), int(scores[i])) for n, i in enumerate(best)}
    assert set(map(tuple, got)) == expected


def test_language_and_toxicity_learn(spark):
    # Made-up words: two languages, and one insult.
    random = np.random.default_rng(5)
    parts = {"xa": ["tho", "ing", "wer", "ath"], "xb": ["eau", "oir", "que", "leu"]}
    text = lambda lang: " ".join("".join(random.choice(parts[lang], 3)) for _ in range(30))
    rows = [(k, text(lang) + (" grumblehead" if k % 5 == 0 else ""), lang, int(k % 5 == 0)) for k in range(400) for lang in [("xa", "xb")[k % 2]]]
    rows += [(900, None, None, None), (901, "123 !", None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = language.train(table, F.col("doc_id") < 300)
    got = {r["doc_id"]: r["lang_pred"] for r in language.predict(table, model).collect()}
    assert got[900] == got[901] == "und"
    assert np.mean([got[r[0]] == r[2] for r in rows[300:400]]) > 0.95
    assert language.drop_unknown(table, model).count() == 400
    machine = toxicity.train(table, table.select("doc_id", "toxic"), F.col("doc_id") < 300)
    score = {r["doc_id"]: r["predicted"] for r in toxicity.score(table, machine).collect()}
    assert [score[r[0]] for r in rows[300:400]] == [r[3] for r in rows[300:400]] and score[900] == 0


def test_toxicity_of_two_words_together(spark):
    # Made-up words: toxic with both or neither of two words, so that none of them tells anything alone.
    random = np.random.default_rng(8)
    rows = []
    for k in range(1500):
        first, second = random.integers(2, size=2)
        words = [f"w{''.join(random.choice(list('abcdefgh'), 3))}" for _ in range(25)] + ["blue"] * first + ["moon"] * second
        rows.append((k, " ".join(random.permutation(words)), int(first == second)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    machine = toxicity.train(table, table.select("doc_id", "toxic"), F.col("doc_id") < 1200)
    score = {r["doc_id"]: r["predicted"] for r in toxicity.score(table, machine).collect()}
    assert np.mean([score[k] == toxic for k, _, toxic in rows[1200:]]) > 0.95


def test_languages_are_learned_from_whole_texts(spark):
    # Made-up words: all texts start alike for thousands of letters; only what follows tells the languages apart.
    random = np.random.default_rng(6)
    parts = {"xa": ["tho", "ing", "wer", "ath"], "xb": ["eau", "oir", "que", "leu"]}
    word = lambda lang: "".join(random.choice(parts[lang], 3))
    own = lambda lang: " ".join(word(lang) for _ in range(300))
    rows = [(k, "zzz " * 3000 * (k < 100) + own(lang), lang) for k in range(140) for lang in [("xa", "xb")[k % 2]]]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r["doc_id"]: r["lang_pred"] for r in language.predict(table, language.train(table, F.col("doc_id") < 100)).collect()}
    assert [got[k] for k, _, _ in rows[100:]] == [lang for _, _, lang in rows[100:]]


def test_empty_tables(spark, docs):
    none = docs.filter("false")
    assert exact_dedup.duplicate_groups(none).count() == near_dedup.near_duplicates(none).count() == mixing.mix(none).count() == 0
    assert pii.find_personal_data(none).count() == language.predict(none, language.train(none, F.lit(True))).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert topk.top_k(vectors, F.col("vec_id") % 100 == 0).count() == 0
    assert toxicity.score(none, toxicity.train(none, none.select("doc_id", F.lit(1).alias("toxic")), F.lit(True))).count() == 0
