"""Records described alike, against comparing all pairs."""

import math
import re
from collections import Counter, defaultdict

from vitrine import jobs


def all_pairs(texts):
    """Similarities above 0 of every record to every other, by record."""
    words = {k: {w.lower() for w in re.findall(r"[^\W_]+", t or "")} for k, t in texts.items()}
    words = {k: w for k, w in words.items() if w}
    held = Counter(w for ws in words.values() for w in ws)
    weight = {w: math.log(len(words) / n) ** 2 for w, n in held.items()}
    norm = {k: sum(weight[w] for w in ws) for k, ws in words.items()}
    found = defaultdict(dict)
    for a, x in words.items():
        for b, y in words.items():
            shared = sum(weight[w] for w in x & y)
            if a != b and shared > 0:
                found[a][b] = shared / math.sqrt(norm[a] * norm[b])
    return found


def check(got, exact, count=10):
    ranks, total = defaultdict(list), 0.0
    for r in sorted(got, key=lambda r: r["rank"]):
        key, other = (r.category, r.id), (r.similar_category, r.similar_id)
        assert math.isclose(r.similarity, exact[key][other], rel_tol=1e-9)
        ranks[key].append((r["rank"], other, r.similarity))
        total += r.similarity
    for found in ranks.values():
        assert [n for n, _, _ in found] == list(range(1, len(found) + 1)) and len(found) <= count
        assert len({o for _, o, _ in found}) == len(found)
        assert [s for _, _, s in found] == sorted((s for _, _, s in found), reverse=True)
    assert total >= 0.9 * sum(sum(sorted(s.values(), reverse=True)[:count]) for s in exact.values())


def test_catalogues_equal_comparing_all_pairs(spark, data_root):
    folder = f"{data_root}/sf0.01"
    texts = {}
    for table, column in (("movies", "overview"), ("books", "description")):
        texts |= {(table.capitalize(), r.id): r[column] for r in jobs.catalogue(spark, folder, table).collect()}
    check(jobs.similar_records(spark, folder).collect(), all_pairs(texts))
