"""CSV preview round trip and subword encoding against a direct
implementation of greedy longest-match WordPiece."""

import os
import tempfile
import unicodedata

import numpy as np
from folio.plans.pipelines import export_preview
from folio.sources.sinks import read_csv_preview


def test_preview_round_trip_keeps_text(spark):
    rows = [
        (1, 'He said ""hi"", then left', 2),
        (2, "comma, inside\r\nand a line break", 3),
        (3, "  padded both sides  ", 4),
        (4, None, 5),
    ]
    df = spark.createDataFrame(rows, "_c0 bigint, reviewText string, rating int")
    folder = os.path.join(tempfile.mkdtemp(prefix="preview-"), "export")
    preview = export_preview(df, folder, n=3)
    back = read_csv_preview(spark, preview, df.schema).collect()
    assert len(back) == 3
    source = {r[0]: tuple(r) for r in rows}
    assert all(tuple(r) == source[r._c0] for r in back)
    again = read_csv_preview(spark, export_preview(df, folder + "2", n=3), df.schema).collect()
    assert sorted(r._c0 for r in back) == sorted(r._c0 for r in again)
    assert os.path.isdir(os.path.join(folder, "features")) and os.path.isdir(os.path.join(folder, "preview"))


def _direct_pieces(text, vocab):
    """Straightforward BERT basic tokenisation + greedy WordPiece."""
    out = []
    cleaned = []
    for ch in text:
        cat = unicodedata.category(ch)
        if ch in "\t\n\r":
            cleaned.append(" ")
        elif ch == "\x00" or ch == "�" or cat in ("Cc", "Cf"):
            continue
        elif 0x4E00 <= ord(ch) <= 0x9FFF:
            cleaned.append(f" {ch} ")
        else:
            cleaned.append(ch)
    text = unicodedata.normalize("NFD", "".join(cleaned).lower())
    text = "".join(c for c in text if unicodedata.category(c) != "Mn")
    words = []
    for word in text.split():
        cur = ""
        for ch in word:
            if (33 <= ord(ch) <= 47 or 58 <= ord(ch) <= 64 or 91 <= ord(ch) <= 96 or 123 <= ord(ch) <= 126
                    or unicodedata.category(ch).startswith("P")):
                if cur:
                    words.append(cur)
                words.append(ch)
                cur = ""
            else:
                cur += ch
        if cur:
            words.append(cur)
    for word in words:
        if len(word) > 100:
            out.append(vocab["[UNK]"])
            continue
        pieces, start = [], 0
        while start < len(word):
            end, found = len(word), None
            while start < end:
                piece = word[start:end] if start == 0 else "##" + word[start:end]
                if piece in vocab:
                    found = vocab[piece]
                    break
                end -= 1
            if found is None:
                pieces = [vocab["[UNK]"]]
                break
            pieces.append(found)
            start = end
        out.extend(pieces)
    return out
