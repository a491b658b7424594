import random
import re
from collections import Counter, defaultdict

from rows import documents, empty

from tidewater.llm import collocations as module
from tidewater.llm.collocations import collocations


def plain_collocations(rows, top, longest, least, absorbed):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for n in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, found in counts.items():
        candidates = {p: c for p, c in found.items() if len(p) > 1 and c >= least}
        inside = lambda p, q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
        scored = []
        for p, c in candidates.items():
            if not any(len(q) > len(p) and 100 * d >= absorbed * c and inside(p, q) for q, d in candidates.items()):
                score, cut = min((1_000_000 * c * c // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -c, " ".join(p).encode(), found[p[:cut]], found[p[cut:]]))
        out += [(lang, rank, p.decode(), -c, left, right, totals[lang], -score) for rank, (score, c, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def made_up_texts(seed, count):
    """Random words with set phrases, in several languages."""
    rng = random.Random(seed)
    words = ["a", "b", "New", "york", "city", "é", "漢", "x\x1cy", " ", "of", "the"]
    phrases = ["new York city", "ping pong", "the end of the day", "a b", "of of of"]
    text = lambda: "".join(rng.choice([*words, *phrases]) + rng.choice([" ", " ", "  ", "\t", ", ", ". ", "\n"]) for _ in range(rng.randint(0, 60)))
    return [(i, text(), rng.choice(["en", "de", None]), "a", 1) for i in range(count)]


def test_equals_plain_counts(spark, monkeypatch):
    rows = made_up_texts(1, 120) + [(500, None, "en", "a", 0), (501, "", "xx", "a", 0), (502, "hop " * 5000, "en", "a", 1), (503, "tick tock " * 3000, "de", "a", 1)]
    pairs = [(r[1], r[2]) for r in rows]
    for longest, least, absorbed in ((3, 10, 50), (4, 3, 90)):
        monkeypatch.setattr(module, "CHUNK", 2000)
        found = collocations(documents(spark, rows), 30, longest, least, absorbed)
        assert found.columns == ["lang", "rank", "phrase", "count", "left_count", "right_count", "total", "score"]
        assert sorted(map(tuple, found.collect())) == plain_collocations(pairs, 30, longest, least, absorbed)


def test_odd_rows(spark):
    docs = documents(spark)
    texts = [(r.text, r.lang) for r in docs.collect()]
    assert sorted(map(tuple, collocations(docs, 50).collect())) == plain_collocations(texts, 50, 3, 10, 50)
    assert collocations(empty(spark), 50).count() == 0


def test_texts_are_counted_whole(spark, capsys):
    """Texts aren't cut up into a row for each piece before they are counted."""
    module._counted(documents(spark).select("lang", "text"), 1, None).explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "Generate" not in plan


def test_products_beyond_64_bits(spark):
    """Counts of a billion, as a large corpus has them."""
    many = spark.createDataFrame([("en", "a", 3 * 10**12, 1), ("en", "b", 2 * 10**12, 1), ("en", "a b", 10**12, 2), ("en", None, 10**13, 1)], "lang string, phrase string, count long, words int")
    row = module.scored_phrases(many, 10, 50).first()
    assert row.score == 10**6 * 10**24 // (6 * 10**24) and row.total == 10**13
