"""Each corpus operator against a brute-force version, an exact round trip or held-out labels, on small odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
import xxhash

from tripgrid.llm import byte_bpe, corpus_queries, exact_dedup, line_dedup, multiset_hash, packing, pieces, quality, range_coder, shard_table, simhash_dedup, suffix_dedup, token_files
from tripgrid.llm.components import connected_components
from tripgrid.llm.range_coder import decode_ids, encode_ids

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, spans string, row string, id int"
_CHANCE = random.Random(3)


def _prose(n: int) -> str:
    return " ".join("".join(_CHANCE.choices("abcdeéß", k=_CHANCE.randint(1, 9))) for _ in range(n))


PASSAGE = _prose(60)
LONG = _prose(9000)


def _rows() -> list[tuple]:
    """Made-up documents: nulls, empty, very long, repeated, periodic and nearly equal ones, and clashing column names."""
    texts = ["", None, "one", LONG, LONG, LONG[:30000] + "x", PASSAGE, "a b " + PASSAGE + " c", "d " + PASSAGE, "na " * 400, "\n\n\n\n\n"]
    texts += [_prose(_CHANCE.randint(1, 300)) for _ in range(30)] + ["  \t one \x1c<|endoftext|> 漢字 🙂'll"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, "one"), (None, None), (6, PASSAGE), (2, "two\nlines")]
    return [(i, t, "en" if t else None, None, len(t or ""), "s", "r", 1) for i, t in rows]


ROWS = _rows()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


def _texts() -> list[tuple[int | None, str]]:
    return [(r[0], r[1] or "") for r in ROWS]


def test_exact_copies(docs, empty):
    groups: dict[str, list] = {}
    for i, t in _texts():
        groups.setdefault(t, []).append(i)
    expected = Counter()
    for t, ids in groups.items():
        last = max((i for i in ids if i is not None), default=None)
        expected.update((i, last, len(ids), i == last, hashlib.sha256(t.encode()).hexdigest()) for i in ids)
    assert Counter(map(tuple, exact_dedup.exact_copies(docs).collect())) == expected
    assert Counter(map(tuple, exact_dedup.exact_copies(docs, bits=16).collect())) == expected
    left = exact_dedup.drop_exact_copies(docs)
    assert left.columns == docs.columns and Counter(r.text or "" for r in left.collect()) == Counter(dict.fromkeys(groups, 1))
    assert exact_dedup.exact_copies(empty).count() == exact_dedup.drop_exact_copies(empty).count() == 0


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("crowded", [50_000, 2])
def test_repeated_passages(docs, keep_first, crowded):
    place = lambda i, t: (i is not None, i or 0, xxhash.xxh64_intdigest(t.encode(), 42) - (xxhash.xxh64_intdigest(t.encode(), 42) >> 63 << 64))
    seen, first = Counter(), {}
    rows = sorted(_texts(), key=lambda r: place(*r))
    for i, t in rows:
        raw = t.encode()
        for s in range(len(raw) - suffix_dedup.LENGTH + 1):
            seen[own := raw[s : s + suffix_dedup.LENGTH]] += 1
            first.setdefault(own, (place(i, t), s))
    expected = Counter()
    for i, t in rows:
        raw = t.encode()
        gone = np.zeros(len(raw), bool)
        for s in range(len(raw) - suffix_dedup.LENGTH + 1):
            own = raw[s : s + suffix_dedup.LENGTH]
            if seen[own] > 1 and not (keep_first and first[own] == (place(i, t), s)):
                gone[s : s + suffix_dedup.LENGTH] = True
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        expected[i, len(raw), int(gone.sum()), runs, hashlib.sha256(np.frombuffer(raw, np.uint8)[~gone].tobytes()).hexdigest()] += 1
    got = suffix_dedup.removal_digests(suffix_dedup.remove_repeats(docs, keep_first, crowded))
    assert Counter(map(tuple, got.collect())) == expected


def test_passages_leave_other_columns_alone(docs, empty):
    left = suffix_dedup.drop_later_copies(docs)
    assert left.columns == docs.columns and left.count() == docs.count()
    assert all(r.n_chars == len(r.text or "") and r.spans == "s" for r in left.collect())
    assert suffix_dedup.drop_later_copies(empty).count() == 0


def _print(text: str) -> int:
    words = text.encode().lower().split()
    n = max(1, len(words) - 3)
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(n)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies(docs, empty):
    rows = [(i, _print(t)) for i, t in _texts()]
    prints = sorted({p for _, p in rows})
    root = {p: p for p in prints}
    for _ in prints:
        for a in prints:
            root[a] = min(root[b] for b in prints if (a ^ b).bit_count() <= 4)
    least = {r: min((i for i, p in rows if root[p] == r and i is not None), default=None) for r in root.values()}
    expected = Counter((i, f"{p:016x}", least[root[p]]) for i, p in rows)
    assert Counter(map(tuple, simhash_dedup.near_copies(docs).collect())) == expected
    left = simhash_dedup.drop_near_copies(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {c for *_, c in expected}
    assert simhash_dedup.near_copies(empty).count() == 0


def test_close_fingerprints_are_all_joined(spark, monkeypatch):
    base = [_CHANCE.getrandbits(64) for _ in range(20)]
    values = {b ^ sum(1 << x for x in _CHANCE.sample(range(64), _CHANCE.randint(0, 3))) for b in base for _ in range(30)}
    prints = spark.createDataFrame([(v - (v >> 63 << 64),) for v in values], "fingerprint bigint")
    groups = []
    for v in values:
        near = [g for g in groups if any((v ^ o).bit_count() <= 4 for o in g)]
        groups = [g for g in groups if g not in near] + [{v}.union(*near)]
    for homes in (4096, 3):  # with few homes in a cell, anchors are split
        monkeypatch.setattr(simhash_dedup, "HOMES_PER_CELL", homes)
        roots = {r.node: r.root for r in connected_components(simhash_dedup.close_fingerprints(prints)).collect()}
        found: dict[int, set] = {}
        for v in values:
            signed = v - (v >> 63 << 64)
            found.setdefault(roots.get(signed, signed), set()).add(v)
        assert sorted(map(sorted, found.values())) == sorted(map(sorted, groups))


def test_repeated_lines(spark, empty):
    rows = [(1, "a\nb\nc\nd"), (2, "x\nb\nc\nd\ny"), (3, "a\nb"), (4, None), (5, "q\nq\nq\nq\nq"), (6, "b\nc\nd")]
    got = {r.doc_id: (r.n_lines, r.n_removed, r.text) for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {1: (4, 0, "a\nb\nc\nd"), 2: (5, 3, "x\ny"), 3: (2, 0, "a\nb"), 4: (1, 0, ""), 5: (5, 4, "q"), 6: (3, 3, "")}
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_repeated_windows_equal_a_plain_search(spark):
    # Made up: documents of few different lines, so that passages repeat within and across them, overlaps included.
    chance = random.Random(11)
    rows = [(i, "\n".join(chance.choices(["a", "b", "", "c c"], [5, 2, 1, 1], k=chance.randint(0, 14)))) for i in range(60)]
    seen, expected = set(), {}
    for doc_id, text in rows:
        lines, gone = text.split("\n"), set()
        for i in range(len(lines) - 2):
            window = tuple(lines[i : i + 3])
            gone |= {i, i + 1, i + 2} if window in seen else set()
            seen.add(window)
        expected[doc_id] = (len(lines), len(gone), "\n".join(line for i, line in enumerate(lines) if i not in gone))
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected and len(found) == len(rows)


def test_byte_bpe_equals_tiktoken_and_decodes(docs, empty, tokenizers):
    import tiktoken

    path = os.path.join(tokenizers, "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = byte_bpe.read_ranks(lines)
    codec = tiktoken.Encoding("own", pat_str=pieces.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = Counter((r.doc_id, r.ids, r.decoded) for r in byte_bpe.encode_documents(docs, path).collect())
    assert got == Counter((i, np.array(codec.encode_ordinary(t), "<u4").tobytes(), t.encode()) for i, t in _texts())
    assert byte_bpe.encode_documents(empty, path).count() == 0
    assert byte_bpe.merge_piece(b"a" * 5000, ranks) == codec.encode_ordinary("a" * 5000)


def test_texts_split_together_equal_the_pattern_on_each():
    # Made up: apostrophes, white space and letters of many kinds in every order, also across the ends of texts.
    chance = random.Random(7)
    signs = [*"''''sstmdrevllé漢٣1.🙂!ß", *" " * 6, "\n", "\t", "\xa0", "\x1c", " ", "\x00", "́", "ѥ"]
    for n in (0, 1, 20_000):
        texts = ["".join(chance.choices(signs, k=chance.randint(0, 12))) for _ in range(n)]
        found, before = pieces.split_texts(texts)
        found = [piece.decode() for piece in found.to_pylist()]
        assert [found[a:b] for a, b in zip(before, before[1:])] == [regex.findall(pieces.SPLIT_PATTERN, text) for text in texts]


def test_a_repeated_piece_is_looked_up_once(monkeypatch):
    looked_up, look_up = [], pieces.PieceCache._look_up
    monkeypatch.setattr(pieces.PieceCache, "_look_up", lambda cache, own: looked_up.extend(own) or look_up(cache, own))
    cache = pieces.PieceCache(lambda new: pa.array(new, pa.large_binary()))
    texts = ["one two one" + " two one" * 1000, "", " two"]
    assert list(cache.encode_all(texts)) == [text.encode() for text in texts]
    assert sorted(looked_up) == [b" one", b" two", b"one"]


def test_forgotten_pieces_are_encoded_again(monkeypatch):
    monkeypatch.setattr(pieces, "_groups", lambda texts: ([text] for text in texts))
    encoded = []
    cache = pieces.PieceCache(lambda new: encoded.append(new) or pa.array(new, pa.large_binary()), most=2)
    texts = ["a b c", "b b c", "a b", "a"]
    assert list(cache.encode_all(texts)) == [text.encode() for text in texts]
    assert encoded == [[b"a", b" b", b" c"], [b"b"], [b"a"], []]


def _ids(text: str, tokenizers: str) -> bytes:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4").tobytes()


def test_token_files(spark, docs, empty, scratch, tokenizers, monkeypatch):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    token_files.write_token_files(docs, path, f"{scratch}/tokens")
    rows = token_files.read_token_files(spark, f"{scratch}/tokens").orderBy("start").collect()
    assert Counter((r.doc_id, r.ids) for r in rows) == Counter((i, _ids(t, tokenizers)) for i, t in _texts())
    assert [r.doc_id is not None and r.doc_id for r in rows] == sorted(r.doc_id is not None and r.doc_id for r in rows)
    assert [r.start for r in rows] == np.cumsum([0, *(len(r.ids) // 4 for r in rows)])[:-1].tolist()
    token_files.write_token_files(empty, path, f"{scratch}/none")
    assert token_files.check_token_files(spark, f"{scratch}/none").count() == 0


def test_range_coder_round_trip_and_checksum():
    for ids in ([], [7], [0] * 9000, [2**32 - 1, 0] * 3000, [_CHANCE.randrange(50_000) for _ in range(7000)]):
        ids = np.array(ids, np.uint32)
        assert (decode_ids(encode_ids(ids)) == ids).all()
    damaged = bytearray(encode_ids(np.arange(5000, dtype=np.uint32)))
    damaged[-100] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        decode_ids(bytes(damaged))


def test_range_coder_on_regular_frequencies():
    # Shares that are powers of two make the coder's range fill a whole word exactly.
    order = np.random.default_rng(1)
    for ids in (np.arange(4096).repeat(256), np.arange(256).repeat(4096), np.arange(500_000)):
        ids = order.permutation(ids).astype(np.uint32)
        assert (decode_ids(encode_ids(ids)) == ids).all()


def test_an_id_is_coded_in_one_step(monkeypatch):
    steps, narrow = [], range_coder._Coder.narrow
    monkeypatch.setattr(range_coder._Coder, "narrow", lambda *own: steps.append(1) or narrow(*own))
    encode_ids(np.arange(50_000, dtype=np.uint32))
    assert len(steps) == range_coder.BLOCK_IDS


def test_mixed_orders_need_fewer_bits_than_any_single_one(monkeypatch):
    # Made up: ids that follow a pair, ids that follow a single id, and rare ones.
    chance, ids = random.Random(5), [1, 2]
    while len(ids) < 20_000:
        kind = chance.random()
        ids.append((ids[-1] * 7 + ids[-2] * 3) % 97 if kind < 0.4 else ids[-1] * 5 % 97 if kind < 0.7 else chance.randrange(97))
    ids = np.array(ids, np.uint32)
    sizes = {}
    for orders in ((), (1,), (2,), (2, 1)):
        monkeypatch.setattr(range_coder, "_MIXED_ORDERS", orders)
        coded = encode_ids(ids)
        assert (decode_ids(coded) == ids).all()
        sizes[orders] = len(coded)
    assert sizes.pop((2, 1)) < min(sizes.values())


def test_packing(docs, empty, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    rows = packing.pack_documents(docs, path).collect()
    cut = Counter()
    for i, t in _texts():
        ids = _ids(t, tokenizers)
        n = len(ids) // 4
        edges = [0, *range(n % 2048 or 2048, n + 1, 2048)]
        cut.update((i, p, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for p, (a, b) in enumerate(zip(edges, edges[1:])))
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == cut
    places: dict[int, list] = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in places.values():
        ends = np.cumsum([length for _, length in sorted(own)])
        assert [o for o, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert len(places) <= -(-sum(r.length for r in rows) // 2048) + 1
    assert packing.pack_documents(empty, path).count() == 0


def test_fingerprints(docs, empty):
    got = {(r.doc_id, r.n_chars, r.edited_sha256): r for r in multiset_hash.compare_with_neighbours(docs).collect()}
    known = sorted((r for r in _texts() if r[0] is not None and r[0] > 6), reverse=True)
    for (i, t), (_, following) in zip(known, known[1:]):
        row = got[i, len(t), hashlib.sha256(multiset_hash.edited_text(t, following).encode()).hexdigest()]
        assert 0 <= row.near_next <= 1 and 0 <= row.near_edited <= 1
        if len(t) > 300 and t != following:
            alike = PASSAGE in t and PASSAGE in following  # all but a few words
            assert row.near_edited > 0.3 and (row.near_next > 0.85 if alike else row.near_next < 0.3)
    assert multiset_hash.compare_with_neighbours(empty).count() == 0


def test_one_more_word_in_a_long_paragraph_keeps_the_likeness():
    words = _prose(200).split()
    texts = [" ".join(words), *(" ".join([*words[:at], "more", *words[at:]]) for at in (0, 3, 101, 200))]
    own, *longer = multiset_hash.sketches(texts)
    assert all(multiset_hash.likeness(own, other) > 0.85 for other in longer)


def test_a_stored_fingerprint_takes_in_and_gives_up_paragraphs(docs, empty):
    stored = {r.doc_id: r for r in multiset_hash.fingerprint_documents(docs).collect()}
    text = dict(_texts())[9]
    assert stored[9].fingerprint == multiset_hash.fingerprint(text)
    longer = multiset_hash.with_paragraph(multiset_hash.with_paragraph(stored[9].fingerprint, "new"), "é last")
    assert longer == multiset_hash.fingerprint(f"new\n{text}\né last") == multiset_hash.fingerprint(f"é last\nnew\n{text}")
    assert multiset_hash.without_paragraph(longer, "new") == multiset_hash.fingerprint(f"{text}\né last") != stored[9].fingerprint
    assert multiset_hash.fingerprint_documents(empty).count() == 0


def test_likeness_is_the_share_of_common_runs():
    def runs(text: str) -> Counter:
        return Counter(tuple(p.split()[i : i + 4]) for p in text.split("\n") for i in range(len(p.split()) - 3))

    # Made up: texts in which one line comes up to 90 times, and parts of a common text.
    line, text = _prose(12), _prose(400)
    pairs = [(f"{text}\n" + f"{line}\n" * n, f"{_prose(n * 5)}\n{text[: len(text) // k]}\n" + f"{line}\n" * (n // k)) for n in (1, 30, 90) for k in (1, 2, 5)]
    for a, b in pairs:
        expected = 2 * (runs(a) & runs(b)).total() / (runs(a).total() + runs(b).total())
        assert abs(multiset_hash.likeness(*multiset_hash.sketches([a, b])) - expected) < 0.15


def test_shards(docs, scratch, spark):
    names = [f"s{i}" for i in range(10)]
    table, fewer = shard_table.fill_table(names), shard_table.fill_table(names[:-1])
    sizes = Counter(table)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert sum(a != b for a, b in zip(table, fewer)) < 0.25 * len(table)
    placed = shard_table.place_on_shards(docs, "doc_id", names).collect()
    assert len(placed) == len(_texts()) and all(r.shard == names[table[r.slot]] for r in placed)
    shard_table.write_shards(docs, "doc_id", names, f"{scratch}/shards")
    assert Counter(r.doc_id for r in spark.read.parquet(f"{scratch}/shards").collect()) == Counter(i for i, _ in _texts())
    with pytest.raises(ValueError):
        shard_table.fill_table(["a"], 10)


def test_whole_documents_are_written_to_their_shards(spark, medium, scratch, monkeypatch):
    monkeypatch.setattr(corpus_queries, "run_folder", lambda *_: f"{scratch}/placed")
    listed = corpus_queries.document_shards(spark, medium).collect()
    table = spark.read.parquet(f"{medium}/documents.parquet")
    placed = shard_table.place_on_shards(table, "doc_id", corpus_queries.SHARDS)
    assert Counter((r.doc_id, r.shard) for r in listed) == Counter((r.doc_id, r.shard) for r in placed.collect())
    written = spark.read.parquet(f"{scratch}/placed").select(table.columns)
    assert written.exceptAll(table).count() == 0 and written.count() == table.count()


def test_quality_on_held_out_labels(spark, medium, docs, empty):
    table = spark.read.parquet(f"{medium}/documents.parquet").join(spark.read.parquet(f"{medium}/labels.parquet"), "doc_id")
    taught = table.where("doc_id % 3 > 0").select("doc_id", "quality", "toxic")
    rows = quality.score_quality(table.drop("quality", "toxic"), taught).join(table.where("doc_id % 3 = 0").select("doc_id", "quality", "toxic"), "doc_id").collect()
    right = [(r["kept"] == (r[5] == 1 and r[6] == 0)) for r in rows]
    assert len(right) > 50 and sum(right) / len(right) > 0.85
    none = taught.limit(0)
    assert quality.drop_low_quality(docs, none).count() == docs.count() and quality.drop_low_quality(docs, none).columns == docs.columns
    assert quality.score_quality(empty, none).count() == 0


def test_views_teach_each_other_from_all_unlabelled_documents(spark, monkeypatch):
    # Made-up texts: one in fifteen of the unlabelled documents has a telling word or source.
    kinds = [("good fine", "a"), ("bad poor", "b")]
    rows = [(i, f"{kinds[i % 2][0]} {_prose(5)}", "en", kinds[i % 2][1]) for i in range(200)]
    rows += [(i, *((kinds[i % 2][0], "en", kinds[i % 2][1]) if i % 15 == 0 else ("good bad fine poor", "en", "c"))) for i in range(200, 800)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    labels = spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(200)], "doc_id bigint, quality int, toxic int")
    fitted, fit = [], quality.fit_logistic
    monkeypatch.setattr(quality, "fit_logistic", lambda x, y: fitted.append(len(y)) or fit(x, y))
    monkeypatch.setattr(quality, "UNLABELLED", 40)
    assert quality.learn_quality(table, labels)
    assert max(fitted) >= 150 + 25
