import hashlib
import random

from tessera.llm.fingerprints import edited_fingerprints, fingerprints, within_radius

SCHEMA = "block int, doc_id bigint, text string, words string"


def test_edited_texts_follow_the_order_of_ids(spark):
    draw = random.Random(2)
    texts = ["", None, "wörd 😀 naïve end", "one", " \n\t", "x" * 300_000] + [
        " ".join(draw.choice("pear plum fig lime kiwi date nut corn rice bean oat rye".split()) + str(draw.randrange(90)) for _ in range(draw.randrange(1, 400)))
        for _ in range(150)]
    ids = draw.sample(range(-500, 10**12, 999_983), len(texts))
    df = spark.createDataFrame([(0, i, t, "w") for i, t in zip(ids, texts)], SCHEMA)
    found = {r.doc_id: r for r in edited_fingerprints(df).collect()}
    assert len(found) == len(texts)
    order = sorted(zip(ids, (t or "" for t in texts)))
    for (i, text), (after, following) in zip(order, order[1:] + order[:1]):
        quarter = len(text) // 4
        edited = text[:len(text) - quarter] + following[:quarter]
        row = found[i]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        bits = bin(int(row.fingerprint, 16) ^ int(found[after].fingerprint, 16)).count("1")
        assert row.near_next == 1 - bits / 128
        assert row.near_edited == 1 - bin(int(row.fingerprint, 16) ^ int(row.edited_fingerprint, 16)).count("1") / 128
    long = [r for r in found.values() if r.n_chars > 1000 and r.n_chars < 300_000]
    assert sum(r.near_edited for r in long) / len(long) > 0.7


def test_repeated_rows_and_missing_ids(spark):
    rows = [(0, 1, "a b c d", ""), (0, 1, "a b c d", ""), (0, None, "zz", ""), (0, 2, "a b c d", ""), (0, None, None, "")]
    found = edited_fingerprints(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 5
    assert len({r.fingerprint for r in found if r.n_chars == 7}) == 1
    one = edited_fingerprints(spark.createDataFrame(rows[3:4], SCHEMA)).collect()
    assert one[0].near_next == 1.0
    assert edited_fingerprints(spark.createDataFrame([], SCHEMA)).count() == 0


def test_search_finds_every_fingerprint_within_the_radius(spark):
    draw = random.Random(4)
    centres = [draw.getrandbits(128) for _ in range(6)]
    prints = {c ^ sum(1 << b for b in draw.sample(range(128), draw.randrange(9))) for c in centres for _ in range(40)} | {0, (1 << 128) - 1}

    def halves(values):
        signed = lambda x: x - (1 << 64) if x >> 63 else x
        return spark.createDataFrame([(signed(v >> 64), signed(v & (1 << 64) - 1)) for v in values], "high bigint, low bigint")

    queries = sorted(prints)[::5]
    for radius, spare in ((3, 1), (6, 2)):
        found = within_radius(halves(queries), halves(list(prints) * 2), radius, spare)
        got = sorted(((r[0] % 2**64) << 64 | r[1] % 2**64, (r[2] % 2**64) << 64 | r[3] % 2**64, r[4]) for r in found.collect())
        assert got == sorted((q, p, (q ^ p).bit_count()) for q in queries for p in prints if (q ^ p).bit_count() <= radius)


def test_fingerprints_of_equal_and_empty_texts(spark):
    df = spark.createDataFrame([(0, 1, "Some Words here", ""), (0, 2, "words  here\nsome", ""), (0, 3, None, ""), (0, 4, "", "")], SCHEMA)
    found = {r.doc_id: (r.high, r.low) for r in fingerprints(df).collect()}
    assert found[1] == found[2] != (0, 0) and found[3] == found[4] == (0, 0)
