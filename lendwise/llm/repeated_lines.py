"""Remove lines that occurred earlier in the corpus, exactly or with a few characters or words changed.

A changed word changes two pairs of neighbouring words, and a changed character three at most. So near
lines still have one of their first pairs in common, in any fixed order of all pairs, if one pair more is
taken than the allowed changes can touch. Pairs of long words come first, as few lines share those.
Lines that meet in a pair are compared by edit distance.

Lines with too few pairs for that are cut into one segment more than the allowed number of edits, which
keeps at least one segment unchanged, close to its old place. They are indexed by these segments, and
probed with the substrings that could be such a segment of another line, given both lengths. The same is
done with words for letters. Lines of three times ``RUN`` words and more that repeat few pairs are
indexed by short word sequences: so many words allow so few edits that ``RUN`` words in a row are
unchanged, and the lowest hash among the sequences in such a run is the same in both lines.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, groupby
from operator import ne
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.llm.stored import broadcast_if_small, row_id, store
from lendwise.llm.words import WordBlock, word_blocks

#: Lines of one side of a comparison that a task holds at once.
BLOCK_LINES = 2000
#: Up to so many removed lines are sent to every task, 12 bytes each, rather than shuffling all texts.
FEW_LINES = 1_000_000
#: Near lines have at least so many neighbouring words in common if two or more words may differ.
RUN = 7
_SEQUENCE = 4
#: Bits of a key made of two words; the others number the lines of a block.
_KEY_BITS = 42
#: Lines that share a key are told apart by their signs up to this many.
_CROWD = 32
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def word_edits(words: int) -> int:
    """Words that may be put in, left out or replaced in a line of ``words`` words: about one in seven."""
    return max(1, words // RUN - 1) if words >= RUN else 0


def within_edits(a: str, b: str, edits: int) -> bool:
    """Whether at most ``edits`` characters put in, left out or replaced turn ``a`` into ``b``.

    What both lines begin and end with is skipped. The rest is compared with one bit vector per row
    of the distance table (Myers' method), held to the ``2 * edits + 1`` cells around the diagonal,
    and given up once every path costs too much.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    skip = len(commonprefix((a, b)))
    a, b = a[skip:], b[skip:]
    skip = len(commonprefix((a[::-1], b[::-1])))
    a, b = a[: len(a) - skip], b[: len(b) - skip]
    if len(a) > len(b):
        a, b = b, a
    if not a:
        return len(b) <= edits
    # reach[k]: bit d is set if k edits reach diagonal d - edits; rows of ``a`` are taken one by one.
    width, middle = 2 * edits + 1, edits
    full = (1 << width) - 1
    places: dict[str, int] = {}  # for each letter, a bit for each of its places in ``b``
    for i, letter in enumerate(b):
        places[letter] = places.get(letter, 0) | 1 << i + edits
    reach = [full >> (edits - k) & (full << (edits - k)) & full for k in range(edits + 1)]
    reach = [r & ~((1 << middle) - 1) for r in reach]  # before the first row only insertions are possible
    for i, letter in enumerate(a):
        same = places.get(letter, 0) >> i & full
        before, reach = reach, [reach[0] & same]
        for k in range(1, edits + 1):
            replaced, removed = before[k - 1], before[k - 1] >> 1
            reach.append((before[k] & same | replaced | removed | reach[k - 1] << 1) & full)
        if not reach[edits]:
            return False
    return bool(reach[edits] >> (len(b) - len(a) + middle) & 1)


def edit_distance(a: str, b: str) -> int:
    """Letters put in, left out or replaced to turn ``a`` into ``b``; the time hardly depends on how many.

    A column of the distance table is held as two bit vectors: where the distance rises by one from a row to
    the next, and where it falls (Myers' method).
    """
    if not a or not b:
        return len(a) + len(b)
    places: dict[str, int] = {}
    for i, letter in enumerate(a):
        places[letter] = places.get(letter, 0) | 1 << i
    full, last = (1 << len(a)) - 1, 1 << len(a) - 1
    rises, falls, distance = full, 0, len(a)
    for letter in b:
        same = places.get(letter, 0)
        level = ((same & rises) + rises ^ rises) | same | falls  # cells that cost no more than the one diagonally before
        right_rises, right_falls = falls | full & ~(level | rises), level & rises
        distance += bool(right_rises & last) - bool(right_falls & last)
        right_rises, right_falls = right_rises << 1 | 1, right_falls << 1
        rises, falls = (right_falls | ~(level | right_rises)) & full, right_rises & level & full
    return distance


def _segments(length: int, edits: int) -> list[tuple[int, int]]:
    """Start and length of each of the ``edits + 1`` segments of a line; the last ones are longer."""
    count = edits + 1
    short, longer = divmod(length, count)
    sizes = [short + (i >= count - longer) for i in range(count)]
    return [(sum(sizes[:i]), n) for i, n in enumerate(sizes)]


def line_keys(line: str, edits: int) -> tuple[list[int], list[int]]:
    """Keys under which ``line`` is indexed, and the other keys with which it looks for shorter or equal lines."""
    return _segment_keys(line.encode("utf-32-le", "surrogatepass"), len(line), edits)


def _segment_keys(data: bytes, size: int, edits: int) -> tuple[list[int], list[int]]:
    """The keys of a sequence of ``size`` letters or words, each of equally many bytes."""
    unit = len(data) // size
    key = lambda length, i, start, n: xxhash.xxh3_64_intdigest(data[unit * start : unit * (start + n)], seed=length * 64 + i)
    index = [key(size, i, start, n) for i, (start, n) in enumerate(_segments(size, edits))]
    probes = []
    for fewer in range(edits + 1):
        length = size - fewer
        for i, (start, n) in enumerate(_segments(length, edits)):
            left = edits - i  # edits that may lie after this segment
            first = max(0, start - i, start + fewer - left)
            last = min(size - n, start + i, start + fewer + left)
            probes += [key(length, i, at, n) for at in range(first, last + 1) if fewer or at != start]
    return index, probes


def word_keys(lines: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Keys by which lines meet lines with few other words: (line, key, whether it is indexed) for each block.

    Lines of fewer than three times ``RUN`` words are cut into segments of words; the longest of them also look for
    lines with one word fewer.
    """
    for block in word_blocks(lines):
        sizes = np.diff(block.bounds)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        sequences, _ = block.windows(_SEQUENCE)
        width = RUN - _SEQUENCE + 1
        at, low = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
        if len(sequences) >= width:
            low = np.lib.stride_tricks.sliding_window_view(sequences, width).min(axis=1)
            first = owner[: len(low)]
            use = (first == owner[RUN - 1 :]) & (sizes[first] >= 3 * RUN)
            use[1:] &= ~((low[1:] == low[:-1]) & use[:-1] & (first[1:] == first[:-1]))
            at, low = first[use], low[use]
        keys, owners, indexed = [], [], []
        for i in np.flatnonzero((sizes >= RUN) & (sizes <= 3 * RUN)):
            index, probes = _segment_keys(block.hashes[block.bounds[i] : block.bounds[i + 1]].tobytes(), int(sizes[i]), 1)
            keys += index + probes
            owners += [i] * (len(index) + len(probes))
            indexed += [True] * len(index) + [False] * len(probes)
        yield (
            block.first + np.concatenate([at, np.array(owners, dtype=np.int64)]), np.concatenate([low, np.array(keys, dtype=np.uint64)]),
            np.concatenate([np.ones(len(at), dtype=bool), np.array(indexed, dtype=bool)]),
        )


def _most_edits(words: np.ndarray) -> np.ndarray:
    """``word_edits`` of many lines."""
    return np.where(words >= RUN, np.maximum(1, words // RUN - 1), 0)


def pair_keys(block: WordBlock, edits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs of neighbouring words under which lines meet: (line, key) per pair, and the lines with too few pairs."""
    sizes = np.diff(block.bounds)
    enough = np.maximum(2 * _most_edits(sizes), 3 * edits) + 1
    pairs, inside = block.windows(2)
    # Line, length of the shorter word (long ones first) and hash in one number, so that one sort gives the order.
    shorter = np.minimum(np.minimum(block.sizes[:-1], block.sizes[1:]), 63).astype(np.uint64)
    owner = np.repeat(np.arange(len(block), dtype=np.uint64), sizes)[: len(pairs)]
    ranked = (owner << np.uint64(_KEY_BITS) | (np.uint64(63) - shorter) << np.uint64(_KEY_BITS - 6) | pairs >> np.uint64(70 - _KEY_BITS))[inside]
    ranked.sort()
    ranked = ranked[np.append(True, ranked[1:] != ranked[:-1])] if len(ranked) else ranked
    owner = (ranked >> np.uint64(_KEY_BITS)).astype(np.int64)
    counts = np.bincount(owner, minlength=len(block))
    first = np.arange(len(ranked)) - np.repeat(np.cumsum(counts) - counts, counts) < enough[owner]
    return owner[first], ranked[first] & np.uint64((1 << _KEY_BITS) - 1), np.flatnonzero(counts < enough)


def _signs(block: WordBlock) -> np.ndarray:
    """Number of words of each line (1,023 at most), and for each of 54 bins whether it holds an odd number of them."""
    sizes = np.diff(block.bounds)
    signs = np.minimum(sizes, 1023).astype(np.uint64) << np.uint64(54)
    some = np.flatnonzero(sizes)
    if len(some):
        signs[some] |= np.bitwise_xor.reduceat(np.uint64(1) << block.hashes % np.uint64(54), block.bounds[some])
    return signs


def _signs_allow(a: np.ndarray, b: np.ndarray, edits: int) -> np.ndarray:
    """False for lines whose ``_signs`` differ too much for near lines."""
    x, y = ((s >> np.uint64(54)).astype(np.int64) for s in (a, b))
    most = _most_edits(np.minimum(x, y))
    odd = np.bitwise_count((a ^ b) & np.uint64((1 << 54) - 1))
    return (np.abs(x - y) <= np.maximum(most, edits)) & (odd <= np.maximum(2 * most, 3 * edits))


def _segment_rows(lines: pa.Array, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """(line, key) by segments and word sequences, for lines with too few pairs."""
    enough = RUN * (edits + 1) + 2 * edits  # so many words keep ``RUN`` unchanged in a row: word keys find them
    found = [(owners, keys) for owners, keys, _ in word_keys(lines)]
    for i, line in enumerate(lines.to_pylist()):
        if len(_WORD.findall(line)) < enough:
            keys = np.array(sum(line_keys(line, edits), []), dtype=np.uint64)
            found.append((np.full(len(keys), i), keys))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64))


def _index_lines(edits: int):
    """Task code: the keys of each line, with its signs."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch["number"].to_numpy()
            for block in word_blocks(batch["line"], sized=True):
                owners, keys, few = pair_keys(block, edits)
                others, more = _segment_rows(batch["line"].take(pa.array(few + block.first)), edits)
                owners, keys = np.concatenate([owners, few[others]]), np.concatenate([keys, more])
                columns = [keys.view(np.int64), numbers[block.first + owners], _signs(block)[owners].view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "number", "signs"])

    return rows


def _meeting_lines(edits: int):
    """Task code: of rows sorted by key, those that share their key with a line whose signs allow that both are near.

    Groups of more than ``_CROWD`` rows pass whole, so no group is ever held.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, passing = np.empty((3, 0), dtype=np.int64), None
        for batch in chain(batches, [None]):
            if batch is not None:
                held = np.concatenate([held, [batch[c].to_numpy() for c in ("key", "number", "signs")]], axis=1)
            if not held.shape[1]:
                continue
            starts = np.flatnonzero(np.append(True, held[0, 1:] != held[0, :-1]))
            sizes = np.diff(np.append(starts, held.shape[1]))
            crowded = (sizes > _CROWD) | (held[0, starts] == passing if passing is not None else False)
            # The last group may go on in the next batch.
            done = held.shape[1] if batch is None or crowded[-1] else starts[-1]
            passing = held[0, -1] if crowded[-1] else None
            likely = np.repeat(crowded, sizes)
            shared = np.flatnonzero(np.repeat((sizes > 1) & ~crowded, sizes)[:done])
            keys, numbers, signs = held[:, shared]
            signs = signs.view(np.uint64)
            for apart in range(1, _CROWD):
                at = np.flatnonzero(keys[apart:] == keys[:-apart])
                if not len(at):
                    break
                at = at[(numbers[at] != numbers[at + apart]) & _signs_allow(signs[at], signs[at + apart], edits)]
                likely[shared[at]] = likely[shared[at + apart]] = True
            kept = held[:2, :done][:, likely[:done]]
            held = held[:, done:]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in kept], names=["key", "number"])

    return rows


def near_lines(a: str, b: str, edits: int) -> bool:
    """Whether two lines differ in at most ``edits`` characters or ``word_edits`` words."""
    x, y = (line.encode("utf-8", "surrogatepass").split() for line in (a, b))
    most, other = word_edits(min(len(x), len(y))), len(set(x).difference(y))
    if other > max(most, 2 * edits):  # another letter changes two words at most
        return False
    if other <= most and abs(len(x) - len(y)) <= most:
        if len(x) == len(y) and sum(map(ne, x, y)) <= most:
            return True
        letters: dict[bytes, str] = {}
        x, y = ("".join(letters.setdefault(w, chr(len(letters) % 0x10FFFF + 1)) for w in words) for words in (x, y))
        if within_edits(x, y, most) if most <= 2 else edit_distance(x, y) <= most:
            return True
    return other <= 2 * edits and within_edits(a, b, edits)


def _check_pairs(edits: int):
    """Task code: of lines next to the first line of a key, those near it."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [near_lines(a, b, edits) for a, b in zip(batch["line"].to_pylist(), batch["lead_line"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["number"].filter(pa.array(near, pa.bool_()))], names=["number"])

    return rows


#: Words are counted in so many bins to tell lines apart quickly.
_BINS = 64


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of each line, and how many of them fall into each bin (255 at most)."""
    for batch in batches:
        bins, sizes = np.zeros((len(batch), _BINS), dtype=np.uint8), np.zeros(len(batch), dtype=np.int64)
        for block in word_blocks(batch["line"]):
            owner = np.repeat(np.arange(len(block)), np.diff(block.bounds))
            counts = np.bincount(owner * _BINS + (block.hashes % np.uint64(_BINS)).astype(np.int64), minlength=len(block) * _BINS)
            rows = slice(block.first, block.first + len(block))
            bins[rows], sizes[rows] = np.minimum(counts, 255).reshape(-1, _BINS), np.diff(block.bounds)
        packed = pa.array([row.tobytes() for row in bins], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["id"], batch["number"], pa.array(sizes), packed], names=["id", "number", "words", "bins"])


def _unpacked(bins: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(bins), dtype=np.uint8).reshape(-1, _BINS).astype(np.int16)


def _may_be_near(bins: np.ndarray, words: np.ndarray, other_bins: np.ndarray, other_words: np.ndarray, edits: int) -> np.ndarray:
    """False for lines whose words differ too much to be near."""
    fewer = np.minimum(words, other_words)
    most = _most_edits(fewer)
    # Another word changes two counts by one, another letter three at most.
    return np.abs(bins - other_bins).sum(axis=1) <= np.maximum(2 * most, 3 * edits)


def _likely_pairs(edits: int):
    """Task code: the pairs whose words do not rule it out that they are near."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [(_unpacked(batch[f"{x}bins"].to_pylist()), batch[f"{x}words"].to_numpy()) for x in ("", "lead_")]
            yield batch.select(["number", "lead"]).filter(pa.array(_may_be_near(*sides[0], *sides[1], edits)))

    return rows


def _groups(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[tuple]:
    """Columns of each group of sorted rows; the first three name the group."""
    entries = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in columns)))
    for _, group in groupby(entries, key=lambda row: row[:3]):
        yield tuple(zip(*group))


def _likely_lines(edits: int):
    """Task code: of each group, the open lines that may be near an earlier one, and those earlier ones.

    ``first`` is the earliest of them; groups with much the same lines mostly have it in common.
    """
    names = ["key", "i", "j", "id", "number", "open"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in chain(batches, [None]):
            part = pa.concat_batches([b for b in (held, batch) if b is not None]) if held or batch else None
            if not part:
                continue
            group = np.array([part[c].to_numpy() for c in names[:3]])
            group = np.cumsum(np.append(False, (group[:, 1:] != group[:, :-1]).any(axis=0)))
            # The last group may go on in the next batch.
            done = len(part) if batch is None else int(np.searchsorted(group, group[-1]))
            part, held, group = part.slice(0, done), part.slice(done), group[:done]
            counts, sizes = _unpacked(part["bins"].to_pylist()), part["words"].to_numpy()
            # Most pairs already differ too much in which bins hold an odd number of words.
            odd, most = np.packbits(counts.astype(np.uint8) & 1, axis=1).view(np.uint64).ravel(), _most_edits(sizes)
            still_open, likely, at = part["open"].to_numpy(zero_copy_only=False), np.zeros(done, dtype=bool), np.arange(done)
            for apart in range(1, done):
                at = at[at + apart < done]
                at = at[group[at] == group[at + apart]]
                if not len(at):
                    break
                pair = at[still_open[at + apart]]
                limit = np.maximum(2 * np.minimum(most[pair], most[pair + apart]), 3 * edits)
                pair = pair[np.bitwise_count(odd[pair] ^ odd[pair + apart]) <= limit]
                near = pair[_may_be_near(counts[pair], sizes[pair], counts[pair + apart], sizes[pair + apart], edits)]
                likely[near] = likely[near + apart] = True
            kept = part.select(names).filter(pa.array(likely))
            _, start, of = np.unique(group[likely], return_index=True, return_inverse=True)
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(kept["number"].to_numpy()[start][of])], names=[*names, "first"])

    return rows


def _later_lines(edits: int):
    """Task code: of the open lines of each group, those near an earlier one. Groups with the same ``first`` follow each other."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        later: set[int] = set()
        apart, last = set(), None  # pairs found not to be near in the groups with this first line
        names = ["key", "i", "j", "first", "number", "open", "line", "words", "bins"]
        for _, _, _, firsts, numbers, still_open, lines, words, bins in _groups(batches, names):
            if firsts[0] != last:
                apart, last = set(), firsts[0]
            sizes, counts = np.array(words), _unpacked(list(bins))
            for k in np.flatnonzero(still_open):
                if numbers[k] not in later:
                    for i in np.flatnonzero(_may_be_near(counts[:k], sizes[:k], counts[k], sizes[k], edits)):
                        pair = numbers[i], numbers[k]
                        if pair not in apart:
                            if near_lines(lines[k], lines[i], edits):
                                later.add(numbers[k])
                                break
                            if len(apart) < 50_000:
                                apart.add(pair)
            if len(later) > 100_000:
                yield pa.RecordBatch.from_arrays([pa.array(later, pa.int64())], names=["number"])
                later = set()
        yield pa.RecordBatch.from_arrays([pa.array(later, pa.int64())], names=["number"])

    return rows


def _keep_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, removed, kept = [], [], []
        for text, gone in zip(batch["text"].to_pylist(), batch["gone"].to_pylist()):
            lines = (text or "").split("\n") if text else []
            drop = set(gone or ())
            left = [line for i, line in enumerate(lines) if i not in drop]
            counts.append(len(lines))
            removed.append(len(lines) - len(left))
            kept.append("\n".join(left))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            names=["doc_id", "n_lines", "n_removed", "kept_text"],
        )


def _of(lines: DataFrame, numbers: DataFrame) -> DataFrame:
    """Number and text of those ``lines`` that ``numbers`` lists."""
    return lines.join(broadcast_if_small(numbers.distinct()), "number", "left_semi").select("number", "line")


def _near_earlier(lines: DataFrame, edits: int) -> DataFrame:
    """Numbers of those ``lines`` (id, number, line) that are near an earlier line, by id and number.

    Lines that share a key are first compared with the earliest of them only, each pair once; near copies
    of one line are settled by that. The lines still open then meet all others of their keys, in blocks.
    Counts of words rule out most lines before any text is fetched.
    """
    keys = lines.mapInArrow(_index_lines(edits), "key long, number long, signs long").repartition("key").sortWithinPartitions("key")
    shared = store(keys.mapInArrow(_meeting_lines(edits), "key long, number long"), "shared")
    found = lines.join(broadcast_if_small(shared.select("number").distinct()), "number", "left_semi").select("id", "number", "line")
    counted = store(found.mapInArrow(_count_words, "id long, number long, words long, bins binary"), "words")
    signs = counted.drop("id")
    lead = F.min(F.struct("id", "number")).over(Window.partitionBy("key"))
    meeting = shared.distinct().join(counted.select("id", "number"), "number").withColumn("lead", lead)
    meeting = store(meeting.select("key", "id", "number", F.col("lead.number").alias("lead")), "meeting")

    lead_signs = signs.select(F.col("number").alias("lead"), F.col("words").alias("lead_words"), F.col("bins").alias("lead_bins"))
    pairs = meeting.where("number <> lead").select("number", "lead").distinct().join(signs, "number").join(lead_signs, "lead")
    pairs = store(pairs.mapInArrow(_likely_pairs(edits), "number long, lead long"), "pairs")
    leads = _of(lines, pairs.select(F.col("lead").alias("number"))).select(F.col("number").alias("lead"), F.col("line").alias("lead_line"))
    near = pairs.join(_of(lines, pairs.select("number")), "number").join(leads, "lead").select("number", "line", "lead_line")
    near = store(near.mapInArrow(_check_pairs(edits), "number long").distinct(), "near")

    rest = meeting.join(broadcast_if_small(near).withColumn("near", F.lit(True)), "number", "left")
    rest = rest.withColumn("open", F.col("near").isNull() & (F.col("number") != F.col("lead")))
    crowded = rest.groupBy("key").agg(F.max("open").alias("any_open"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("number")).alias("lines"))
    # Keys with the same lines count as one; two lines have been compared already.
    crowded = crowded.where("any_open and n > 2").groupBy("lines", "n").agg(F.min("key").alias("key"))
    rest = rest.join(crowded.select("key", "n"), "key")
    blocks = F.ceil(F.col("n") / BLOCK_LINES).cast("int")
    own = F.pmod(F.xxhash64("number"), blocks).cast("int")
    rest = rest.select("key", "id", "number", "open", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    rest = rest.select("key", "id", "number", "open", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    group, order = ["key", "i", "j"], ["key", "i", "j", "id", "number"]
    dealt = rest.join(signs, "number").repartition(*group).sortWithinPartitions(*order)
    likely = store(dealt.mapInArrow(_likely_lines(edits), "key long, i int, j int, id long, number long, open boolean, first long"), "likely")
    dealt = likely.join(signs, "number").join(_of(lines, likely.select("number")), "number").repartition("first").sortWithinPartitions("first", *order)
    return store(near.unionByName(dealt.mapInArrow(_later_lines(edits), "number long")).distinct(), "later")


def remove_repeated_lines(docs: DataFrame, edits: int = 2, shortest: int = 40) -> DataFrame:
    """Drop every line that equals or nearly equals a line at an earlier place.

    Returns (doc_id, n_lines, n_removed, kept_text) per row of ``docs`` (doc_id, text; others are
    ignored). Places are ordered by doc_id, null last, and line number. Lines of at least ``shortest``
    characters are also repeats if up to ``edits`` characters, or up to ``word_edits`` words, differ from
    a line whose first place is earlier; shorter ones only if they are equal. Blank lines stay. Lines are judged on the texts as
    given, whatever else is removed. Null and empty texts have no lines. Different texts with one doc_id, or
    with none, are documents of their own; rows that share both doc_id and text are one document.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_id().alias("id"), F.col("text").cast("string").alias("text"))
    rows = rows.withColumn("twin", F.xxhash64("text"))
    place = F.struct("id", "twin", "no")
    lines = rows.select("id", "twin", F.posexplode(F.split("text", "\n")).alias("no", "line")).where(F.trim("line") != "")
    lines = lines.select("id", "twin", "no", "line", F.xxhash64("line", F.length("line")).alias("digest"))
    places = store(lines.select("id", "twin", "no", "digest"), "places")
    repeated = places.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    repeated = store(repeated.select("digest", "first"), "repeated")

    # Each distinct long line is taken from its first place; most lines have only one.
    long_lines = lines.where(F.length("line") >= max(shortest, edits + 1)).join(broadcast_if_small(repeated), "digest", "left")
    distinct = long_lines.where(F.col("first").isNull() | (F.col("first") == place)).select("id", "digest", "line", F.col("first").isNotNull().alias("again"))
    distinct = store(distinct.withColumn("number", F.monotonically_increasing_id()), "lines")
    # Where whole rows repeat, a line has several first places; one of them will do.
    kept = distinct.where("again").groupBy("digest").agg(F.min("number").alias("kept"), F.count("*").alias("n")).where("n > 1")
    extra = distinct.where("again").join(broadcast_if_small(kept), "digest").where("number <> kept").select("number")
    distinct = distinct.join(broadcast_if_small(store(extra, "extra")), "number", "left_anti")
    later = distinct.select("number", "digest").join(_near_earlier(distinct.select("id", "number", "line"), edits), "number")

    later = later.select("digest", F.lit(True).alias("later")).distinct()
    gone = places.join(broadcast_if_small(repeated), "digest", "left").join(broadcast_if_small(later), "digest", "left")
    gone = gone.where(F.col("later").isNotNull() | (F.col("first") != place))
    gone = store(gone.select("id", "twin", "no"), "gone")
    few = gone.limit(FEW_LINES + 1).count() <= FEW_LINES
    gone = gone.groupBy("id", "twin").agg(F.collect_set("no").alias("gone"))
    joined = rows.join(F.broadcast(gone) if few else gone, ["id", "twin"], "left").select("doc_id", "text", "gone")
    return joined.mapInArrow(_keep_lines, "doc_id long, n_lines long, n_removed long, kept_text string")
