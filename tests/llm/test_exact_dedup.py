import hashlib
import random
import re

from marketlake.llm import exact_dedup
from marketlake.llm.exact_dedup import PatriciaTrie, exact_duplicates


def brute_force(rows):
    groups = {}
    for key, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), key is None, key or 0))
    found = []
    for key, text in rows:
        bare = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        best = min(groups[bare])
        keep = None if best[1] else best[2]
        found.append((key, keep, len(groups[bare]), (key, -len(text or "")) == (keep, best[0]),
                      hashlib.sha256(bare.encode()).hexdigest()))
    return found


def ordered(rows):
    return sorted(map(tuple, rows), key=lambda r: tuple((v is None, v) for v in r))


def test_owners_match_brute_force_with_odd_rows(spark):
    rng = random.Random(3)
    rows = [(i, "".join(rng.choice("ab \té") for _ in range(rng.randrange(6)))) for i in range(300)]
    rows += [(900, None), (901, ""), (902, " \n"), (None, "ab"), (7, "x" * 200_000), (8, "x" * 200_000 + " "),
             (5, "same"), (5, "same")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5).selectExpr("*", "1 as kept", "2 as digest")
    assert ordered(exact_duplicates(docs).collect()) == ordered(brute_force(rows))


def test_full_tries_pass_subtrees_on_without_changing_the_result(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "TRIE_BYTES", 20)
    rows = [(i, f"{i % 9} text {i % 7}") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    assert ordered(exact_duplicates(docs).collect()) == ordered(brute_force(rows))


def test_trie_returns_every_text_once():
    rng = random.Random(1)
    texts = [bytes(rng.choice(b"ab") for _ in range(rng.randrange(9))) for _ in range(2000)]
    trie = PatriciaTrie()
    for number, text in enumerate(texts):
        trie.insert(text, (0, False, number))
    found = {text: (owner[2], copies) for text, owner, copies in trie}
    assert found == {text: (texts.index(text), texts.count(text)) for text in set(texts)}


def test_no_rows(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
