import os
import random
import zlib

import numpy as np
from corpus_rows import frame, odd_rows

from kelvin.llm.packing import Packer, pack_documents
from kelvin.llm.token_files import read_token_files, token_index, write_token_files
from kelvin.llm.tokens import Encoder, vocabulary_path


def plain_ids(text, end):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary_path())
    tokenizer.encode_special_tokens = True
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_pieces_encode_like_whole_texts():
    rng = random.Random(5)
    parts = ["a", "b,", "c.", " ", "  ", "\n", " \n", "é", "'s", "'", "12", "中", "\x1c", "!", "🙂", "<|endoftext|>", "\t", "x'll"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(4000)] + ["", " ", "\n"]
    encoder = Encoder(vocabulary_path())
    whole = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    for text, ids, expected in zip(texts, encoder.encode(texts), whole, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == expected.ids, text


def test_token_files_round_trip(spark, scratch):
    rows = odd_rows()
    path = os.path.join(scratch, "tokens")
    write_token_files(frame(spark, rows), path)
    stored = read_token_files(spark, path).collect()
    assert sorted((str(r.doc_id), r.ids) for r in stored) == sorted((str(i), plain_ids(t, 0)) for i, t in rows)
    index = sorted(token_index(spark, path).collect(), key=lambda r: r.start)
    assert [r.start for r in index] == np.cumsum([0, *(r.n_tokens for r in index[:-1])]).tolist()
    ids = [r.doc_id for r in index if r.doc_id is not None]
    assert ids == sorted(ids)
    assert sorted((str(r.doc_id), r.ids_crc32) for r in index) == sorted((str(i), checksum(plain_ids(t, 0))) for i, t in rows)


def test_sequences_hold_every_id_once(spark):
    rows = [r for r in dict.fromkeys(odd_rows()) if r[0] is not None]
    texts = {i: plain_ids(t, 1) for i, t in rows}
    pieces = pack_documents(frame(spark, rows), capacity=256).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert p.length == len(ids) > 0
        assert p.ids_crc32 == checksum(ids)
        assert p.doc_tokens == len(texts[p.doc_id])
        by_doc.setdefault(p.doc_id, []).append((p.start, ids))
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert {d: [x for _, ids in sorted(v) for x in ids] for d, v in by_doc.items()} == texts
    for parts in by_sequence.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] <= 256
    assert len(by_sequence) <= sum(map(len, texts.values())) / 256 + 3  # one open sequence per task


def test_level_keeps_squared_counts_smallest():
    rng = random.Random(3)
    packer = Packer(16)
    for _ in range(300):
        size = rng.randint(1, 15)
        counts = packer.counts[:16].tolist()

        def after(level, counts=counts, size=size):
            new = counts[:]
            new[level] -= level > 0
            if level + size < 16:
                new[level + size] += 1
            return sum(n * n for n in new)

        options = [0, *(h for h in range(1, 17 - size) if counts[h])]
        assert after(packer.level_for(size)) == min(map(after, options))
        list(packer.add(0, bytes(4 * size)))


def test_empty_tables(spark, scratch):
    docs = frame(spark, [])
    write_token_files(docs, os.path.join(scratch, "none"))
    assert token_index(spark, os.path.join(scratch, "none")).count() == 0
    assert pack_documents(docs).count() == 0
