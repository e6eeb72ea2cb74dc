from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from matchup_features.llm import packing

SCHEMA = "doc_id bigint, text string, piece string"
ODD = [None, "", " ", "Hello, World's 42nd  test!", "ÄÖÜ straße İstanbul ΑΣ", "é e ́", "tab\tand no-break　space",
       "<|endoftext|> a<|startoftext|>b", "we'll it's I'M ½ ª º µ ﬁ", "日本語 テキスト 🎉🎉", "x\u0085y\x1cz", "don't\nstop\r\nnow"]


def test_pieces_match_the_tokenizer_on_whole_texts(spark):
    tokenizer = Tokenizer.from_file(packing.tokenizer_file())
    rng = random.Random(1)
    texts = ODD + [" ".join(rng.choice(["the", "Größe", "rerun", "naïve,", "3.14"]) for _ in range(n)) for n in (5, 3000, 9000)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    found = defaultdict(list)
    for r in packing.token_pieces(docs).collect():
        found[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        cut = [ids[a:a + 2048] for a in range(0, len(ids), 2048)]
        assert sorted(found[i]) == [(n, n * 2048, len(c), zlib.crc32(np.array(c, "<u4").tobytes())) for n, c in enumerate(cut)]


def test_sequences_are_full_and_without_gaps(spark):
    rng = random.Random(2)
    rows = [(i % 900, "a " * int(rng.paretovariate(0.8) * 60), None) for i in range(1200)] + [(None, None, None)] * 3
    packed = packing.pack_documents(spark.createDataFrame(rows, SCHEMA), pieces_per_group=700).collect()
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for members in sequences.values():
        at = 0
        for offset, length in sorted(members):
            assert offset == at
            at += length
        assert at <= 2048
    assert sum(r.length for r in packed) == sum(len((t or "").split()) + 1 for _, t, _ in rows)
    assert len(sequences) <= sum(r.length for r in packed) / 2048 + 4


def test_local_search_saves_sequences_that_best_fit_leaves():
    rng, saved = random.Random(0), 0
    for _ in range(200):
        lengths = [rng.randint(15, 60) for _ in range(40)]
        packed, before = packing.pack(lengths, 100), packing.best_fit(lengths, 100)
        assert sorted(i for p in packed for i in p) == list(range(40))
        assert max(sum(lengths[i] for i in p) for p in packed) <= 100
        assert len(packed) <= len(before)
        saved += len(before) - len(packed)
    assert saved > 0


def test_every_sequence_with_room_has_its_turn():
    # Here more than 50 sequences in a row cannot be emptied before one that can.
    rng = random.Random(0)
    lengths = [rng.randint(15, 60) for _ in range(2000)]
    packed = packing.pack(lengths, 100)
    assert sorted(i for p in packed for i in p) == list(range(2000))
    assert max(sum(lengths[i] for i in p) for p in packed) <= 100
    assert len(packed) <= 749


def test_squared_fill_rises_with_every_change(monkeypatch):
    give_away, rises = packing._Underfull.give_away, []

    def watched(self, at):
        total = lambda: sum(sum(self.lengths[i] for i in p) ** 2 for p in self.packed)
        held, before = [list(p) for p in self.packed], total()
        emptied = give_away(self, at)
        rises.append(total() > before or held == self.packed)
        return emptied

    monkeypatch.setattr(packing._Underfull, "give_away", watched)
    rng = random.Random(3)
    for _ in range(30):
        packing.pack([rng.randint(15, 60) for _ in range(40)], 100)
    assert len(rises) > 50 and all(rises)


def test_kept_ids_rebuild_each_row(spark):
    rows = [(1, "the quick fox " * 900, None), (1, "the quick fox " * 900, None), (2, None, None), (3, "one", None)]
    packed = packing.pack_documents(spark.createDataFrame(rows, SCHEMA).repartition(2), keep_ids=True).collect()
    tokenizer, found = Tokenizer.from_file(packing.tokenizer_file()), defaultdict(list)
    for r in sorted(packed, key=lambda r: r.start):
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        found[r.row].extend(r.ids)
    expected = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for _, t, _ in rows]
    assert sorted(found.values()) == sorted(expected)


def test_an_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA)).count() == 0
