"""The corpus operators against plain replays on small texts made up for these tests."""

import base64
import hashlib
import os
import random
import re
import uuid

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lendwise.llm import edit_fingerprints, repeated_lines, source_mixture
from lendwise.llm.benchmark_leaks import find_leaks
from lendwise.llm.quality_classifier import fit_quality, score_quality
from lendwise.llm.queries import URL_RULES
from lendwise.llm.repeated_passages import remove_repeated_passages
from lendwise.llm.similar_documents import BLOCK_DOCUMENTS, dealt_blocks, similar_documents
from lendwise.llm.stored import components
from lendwise.llm.token_counts import count_tokens
from lendwise.llm.url_filters import judge_urls
from lendwise.llm.web_archive import read_captures, read_records, write_archive

SCHEMA = "doc_id long, text string, source string, n_tokens long, component_id string, size int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[str | None]:
    """Random prose with copies, near copies, shared passages and odd cases."""
    rng = random.Random(5)
    prose = lambda n: " ".join(rng.choice("abcdefgh") + str(rng.randrange(60)) for _ in range(n))
    texts = [prose(rng.choice([3, 6, 12, 40, 90, 200])) for _ in range(60)]
    passage = prose(60)
    for text in texts[:25]:
        words = text.split(" ")
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = "edit"
        texts.append(" ".join(words))
    texts += [f"{prose(8)}\n{passage}\n{prose(8)}" for _ in range(6)]
    return [*texts, None, "", " \n\t ", "one", "one", "É " * 30, passage * 40, texts[0]]


@pytest.fixture(scope="module")
def rows():
    return list(enumerate(_texts()))


@pytest.fixture(scope="module")
def docs(spark, rows):
    # Other columns have the names of results, and must not get in the way.
    return spark.createDataFrame([(i, t, ["b", "a", None][i % 3], 1, "x", 2) for i, t in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_passages_seen_earlier_are_removed(docs, rows, nothing):
    seen, want = set(), {}
    for doc, text in rows:
        words = WORD.findall(text or "")
        covered = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            covered |= set(range(i, i + 20)) if window in seen else set()
            seen.add(window)
        want[doc] = (len(words), len(covered), " ".join(w for i, w in enumerate(words) if i not in covered))
    assert {r[0]: tuple(r[1:]) for r in remove_repeated_passages(docs).collect()} == want
    assert remove_repeated_passages(nothing).count() == 0


@pytest.mark.parametrize("percent", [80, 60])
def test_similar_documents_equal_all_pairs(docs, rows, nothing, percent):
    sets = {}
    for doc, text in rows:
        words = [w.lower() if w.isascii() else w for w in WORD.findall(text or "")]
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    label = {doc: doc for doc in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {d: new if x == old else x for d, x in label.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, percent=percent).collect()}
    assert got == {doc: (len(sets[doc]), label[doc]) for doc in sets}
    assert similar_documents(nothing).count() == 0


def test_ids_that_are_missing_or_shared_do_not_mix_texts(spark, scratch_dir):
    # Texts made up for this test: two long ones with a common passage, a short one, near copies.
    words = [f"w{i}" for i in range(60)]
    long, other = " ".join(words), " ".join(["x", "y", *words[:30]])
    near = " ".join([*words[:-1], "z"])
    rows = [(None, long), (None, "short text"), (None, "short text"), (7, other), (7, "a b"), (7, "a b"), (3, near), (None, None), (None, "é")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")

    got = {(r.doc_id, r.n_words, r.n_removed) for r in remove_repeated_passages(docs).collect()}
    assert got == {(3, 60, 0), (7, 32, 30), (7, 2, 0), (None, 60, 59), (None, 2, 0), (None, 0, 0), (None, 1, 0)}
    assert remove_repeated_passages(docs).count() == len(rows)

    got = sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in similar_documents(docs).collect())
    assert got == sorted(
        [("3", 56, "3"), ("None", 56, "3"), ("7", 28, "7"), ("7", 1, "7"), ("7", 1, "7"), ("None", 0, "None")] + [("None", 1, "None")] * 3
    )

    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    counted = count_tokens(docs, path, f"{scratch_dir}/cache-{uuid.uuid4().hex}").collect()
    tokenizer = Tokenizer.from_file(path)
    want = sorted((str(i), len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for i, t in rows)
    assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in counted) == want


def test_many_short_documents_of_a_family_are_compared_in_blocks(spark):
    placed = spark.range(9000).selectExpr("id", "0L family", "6L n")
    blocks = {}
    for r in dealt_blocks(placed).collect():
        blocks.setdefault((r.i, r.j), set()).add(r.id)
    assert max(map(len, blocks.values())) < 2.3 * BLOCK_DOCUMENTS
    assert all(any({a, b} <= ids for ids in blocks.values()) for a in range(0, 9000, 900) for b in range(0, 9000, 700))


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)]
    found = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {i: 0 if i <= 40 else 100 for i in [*range(41), *range(100, 130)]}


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_edit_limit_equals_the_distance_table():
    rng = random.Random(1)
    for _ in range(3000):
        a, b = ("".join(rng.choice("ab") for _ in range(rng.randrange(9))) for _ in range(2))
        for edits in range(4):
            assert repeated_lines.within_edits(a, b, edits) == (_distance(a, b) <= edits), (a, b, edits)
        assert repeated_lines.edit_distance(a, b) == _distance(a, b), (a, b)


def test_near_lines_are_removed(spark, nothing):
    rng = random.Random(2)
    base = ["".join(rng.choice("abcdef ") for _ in range(12)).strip() + "." for _ in range(6)]
    lines = [b if rng.random() < 0.3 else b[: (k := rng.randrange(len(b)))] + rng.choice(["", "x", "yy"]) + b[k + rng.randrange(2) :] for b in base * 12]
    texts = ["\n".join(lines[i : i + 4]) for i in range(0, len(lines), 4)] + [None, "", "\n\n"]
    gone, seen = {}, []
    for doc, text in enumerate(texts):
        for line in (text or "").split("\n"):
            if line.strip(" "):
                gone[doc] = gone.get(doc, 0) + any(x == line or min(len(x), len(line)) >= 8 and _distance(x, line) <= 2 for x in seen)
                seen.append(line)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = repeated_lines.remove_repeated_lines(docs, edits=2, shortest=8).collect()
    assert {r.doc_id: r.n_removed for r in got} == {doc: gone.get(doc, 0) for doc in range(len(texts))}
    assert repeated_lines.remove_repeated_lines(nothing).count() == 0


def test_texts_without_or_with_one_id_keep_their_own_lines(spark):
    same, other = "a line that two of the texts have in common", "a line that only one of all these texts has"
    texts = [(None, f"{same}\n{other}"), (None, f"something else that is long enough\n{same}"), (3, same), (3, f"{other}, or nearly so\nlast")]
    texts += [(9, "a row that comes twice, and is one document then")] * 2
    got = repeated_lines.remove_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    # The text with an id comes first; of those without one, the order is fixed but not stated.
    assert sorted((r.n_lines, r.n_removed) for r in got) == [(1, 0), (1, 0), (1, 0), (2, 0), (2, 1), (2, 1)]
    assert {line for r in got for line in r.kept_text.split("\n") if line} == {line for _, text in texts for line in text.split("\n")}


def test_long_lines_with_other_words_are_removed(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(4, 12)))
    lines, want = [], []
    for size in [8, 13, 14, 20, 21, 22, 27, 28, 35, 60, 100, 230] * 3:
        first, most = [word() for _ in range(size)], repeated_lines.word_edits(size)
        put_in, left_out, replaced, other = (list(first) for _ in range(4))
        put_in.insert(rng.randrange(size), word())
        del left_out[rng.randrange(size)]
        for line, changes in ((replaced, most), (other, 2 * most + 3)):
            for at in rng.sample(range(size), changes):
                line[at] = word()
        lines += [first, put_in, left_out, replaced, other]
        want += [0, 1, 1, 1, 0]
    docs = spark.createDataFrame([(i, " ".join(line)) for i, line in enumerate(lines)], "doc_id long, text string")
    got = {r.doc_id: r.n_removed for r in repeated_lines.remove_repeated_lines(docs, shortest=20).collect()}
    assert [got[i] for i in range(len(lines))] == want


def test_ordinary_lines_have_few_keys_and_meet_no_other_line():
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(4, 12)))
    lines = [[word() for _ in range(60)] for _ in range(50)]
    lines.append([word() if i % 9 == 4 else w for i, w in enumerate(lines[7])])  # as many other words as a near line may have
    batch = pa.RecordBatch.from_arrays([pa.array(range(51)), pa.array([" ".join(line) for line in lines])], names=["number", "line"])
    keys = pa.Table.from_batches(repeated_lines._index_lines(2)([batch])).sort_by("key")
    assert keys.num_rows <= 51 * 15  # a pair of words for each of 7 changes on both sides, and one more
    for rows in (3, 1000):  # groups may go on in the next batch
        meeting = pa.Table.from_batches(repeated_lines._meeting_lines(2)(iter(keys.to_batches(max_chunksize=rows))))
        assert set(meeting["number"].to_pylist()) == {7, 50}


def test_token_counts_and_their_cache(spark, docs, rows, nothing, scratch_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, cache = Tokenizer.from_file(path), f"{scratch_dir}/cache-{uuid.uuid4().hex}"
    want = {d: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for d, t in rows}
    for _ in range(2):
        assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, path, cache).collect()} == want
        assert spark.read.parquet(cache).count() == len({t or "" for _, t in rows})  # the second run adds nothing
    assert count_tokens(nothing, path, cache).count() == 0


def test_benchmark_passages_are_found(spark, nothing):
    rng = random.Random(3)
    prose = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))
    items = [prose(n) for n in (20, 45, 70)]
    changed = items[2].split(" ")
    changed[30] = "other"
    texts = [f"{prose(50)} {items[0].upper()}, {prose(9)}", items[1], f"{prose(5)}\n{' '.join(changed)}", prose(200), items[1][:120], None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    table = spark.createDataFrame([*enumerate(items), (7, None), (8, "too short")], "item_id long, text string")
    for at_once in (1, 100):
        assert {(r.doc_id, r.item_id) for r in find_leaks(docs, table, at_once=at_once).collect()} == {(0, 0), (1, 1), (2, 2)}
    assert find_leaks(nothing, table).count() == 0
    assert find_leaks(docs, table.limit(0)).count() == 0


def test_changed_benchmark_passages_are_found_up_to_the_limit(spark):
    rng = random.Random(9)
    prose = lambda n: ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n)]
    items = [prose(rng.choice([22, 59])) for _ in range(1500)]
    texts = []
    for words in items:
        changed = (len(words) - 4) // 9  # shingles lost at the end; one more brings the similarity below 0.8
        texts.append(" ".join(prose(20) + words[: len(words) - changed] + prose(20)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    table = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(items)], "item_id long, text string")
    found = find_leaks(docs, table).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(len(items))}
    assert min(r.similarity for r in found) < 0.81


def test_quality_scores_tell_held_out_texts_apart(spark, nothing):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice(["th", "er", "on", "an", "re"]) for _ in range(rng.randrange(1, 4)))
    good = lambda: " ".join(word() for _ in range(120))
    texts = [(good(), 1) if i % 2 else (good().upper().replace(" ", "!! "), 0) for i in range(300)]
    labelled = spark.createDataFrame(texts[:200] + [(None, 1), ("x", None)], "text string, quality int")
    model = fit_quality(labelled)
    held_out = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts[200:])] + [(900, None), (901, "")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in score_quality(held_out, model).collect()}
    assert sum((scores[i] >= 0.5) == q for i, (_, q) in enumerate(texts[200:])) >= 97
    assert scores[900] == scores[901] and 0 <= scores[900] <= 1
    assert score_quality(nothing, fit_quality(labelled.limit(0))).count() == 0


def test_edited_texts_and_fingerprints(docs, rows, nothing):
    got = {r.doc_id: r for r in edit_fingerprints.edited_fingerprints(docs, part_chars=2000).collect()}
    texts = [t or "" for _, t in rows]
    for doc, text in enumerate(texts):
        after, half = texts[(doc + 1) % len(texts)], len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert (got[doc].n_chars, got[doc].edited_text) == (len(text), edited)
        assert [got[doc].fingerprint, got[doc].edited_fingerprint] == edit_fingerprints.fingerprints([text, edited])
    assert edit_fingerprints.edited_fingerprints(nothing).count() == 0


def test_mix_comes_near_its_targets(docs, rows, nothing):
    mixed = source_mixture.mix_sources(docs, block=4, shard_words=1500).collect()
    assert all(r["size"] == len(WORD.findall(rows[r.doc_id][1] or "")) and r.taken <= 2 * r["size"] for r in mixed)
    for source in range(3):
        own = [r for r in mixed if r.doc_id % 3 == source]
        assert sum(r["size"] for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.03 * own[0].target + 8
    assert source_mixture.mix_sources(nothing).count() == 0


def test_archive_gives_records_back(spark, scratch_dir):
    payloads = [b"page", b"", b"page", None, b"\x00\xff\r\n\r\nWARC/1.1", b"page"]
    captures = spark.createDataFrame([(i, f"http://x.org/{i}", p) for i, p in enumerate(payloads)], "id long, url string, payload binary")
    for least in (0, 1):
        path = f"{scratch_dir}/archive-{uuid.uuid4().hex}"
        write_archive(captures, path, min_bytes=least)
        got = {r.id: tuple(r[1:]) for r in read_captures(spark, path).collect()}
        for i, payload in enumerate(p or b"" for p in payloads):
            last = max(j for j, p in enumerate(payloads) if (p or b"") == payload)
            leader = last if len(payload) >= least and i < last else None
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            assert got[i] == (len(payload), digest, "revisit" if leader is not None else "response", leader)
        for record in read_records(spark, path).collect():
            header, _, rest = bytes(record.record).partition(b"\r\n\r\n")
            own = (payloads[record.id] or b"") if got[record.id][2] == "response" else b""
            assert rest == own + b"\r\n\r\n" and f"Content-Length: {len(own)}".encode() in header


def test_blocks_reach_aliases_but_not_allowed_pages(spark):
    rules = spark.createDataFrame([("bad.org", "/", "block"), ("org", "/ok/", "allow"), ("bad.org", "/ok/x", "block")], "host string, path string, verdict string")
    link = '<head><link rel="canonical" href="{}"></head>'
    pages = [
        (1, "http://a.com/1", link.format("https://BAD.org/p"), None, "block"),
        (2, "http://b.com/2#top", '<meta http-equiv="refresh" content="0; url=http://a.com/1">', None, "block"),
        (3, "http://fine.org/ok/3", link.format("http://a.com/1"), "org/ok/", "allow"),
        (4, "http://sub.bad.org/ok/xy", "", "bad.org/ok/x", "block"),
        (5, "http://c.com", None, None, "allow"), (6, None, "", None, "allow"), (7, "no address", "", None, "allow"),
    ]
    table = spark.createDataFrame([p[:3] for p in pages], "page_id long, url string, html string")
    assert {r.page_id: (r.rule, r.verdict) for r in judge_urls(table, rules).collect()} == {p[0]: p[3:] for p in pages}


def test_urls_are_judged_by_the_longest_rule(spark):
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = [
        ("http://www.Example.org/es/a?b", "example.org/es/", "block"), ("http://example.org/en/12", "example.org/en/1", "block"),
        ("http://example.org/en/2", "org/", "allow"), ("http://notexample.org/es/", "org/", "allow"), ("http://a.com/fr/x", "com/fr/", "allow"),
        ("http://a.com/de/x#y", "com/de/", "block"), ("http://a.com/de/x#y", "com/de/", "block"), ("http://a.com?/de/", None, "allow"),
        ("http://a.net/de/", None, "allow"),
    ]
    # Columns with the names of results must not get in the way.
    schema = "page_id long, url string, html string, host int, path int, rule int, verdict int, address int"
    table = spark.createDataFrame([(i, p[0], "", 1, 2, 3, 4, 5) for i, p in enumerate(pages)], schema)
    got = [(r.page_id, r.rule, r.verdict) for r in judge_urls(table, rules).collect()]
    assert sorted(got) == [(i, *p[1:]) for i, p in enumerate(pages)]
    assert judge_urls(table.limit(0), rules).count() == 0


def test_archive_of_captures_without_ids_and_of_none(spark, scratch_dir):
    schema = "id long, url string, payload binary, digest int, leader int, header int"
    rows = [(None, None, b"a", 1, 1, 1), (None, "u", b"a", 1, 1, 1), (None, "v", b"b", 1, 1, 1), (4, "w", b"b", 1, 1, 1)]
    for captures in (rows, []):
        path = f"{scratch_dir}/archive-{uuid.uuid4().hex}"
        write_archive(spark.createDataFrame(captures, schema), path)
        got = [(str(r.id), r.payload_bytes, r.record_type, r.refers_to) for r in read_captures(spark, path).collect()]
        assert sorted(got) == sorted((str(c[0]), 1, "response", None) for c in captures)
        assert read_records(spark, path).count() == len(captures)
