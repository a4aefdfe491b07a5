"""Alignment of two public tokenizers, compared with a plain token-by-token alignment. Texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from reelscope.llm.alignment import align_tokenizers, weigh_links


@pytest.fixture(scope="module")
def files() -> tuple[str, str]:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain_groups(text: str | None, first: Tokenizer, second: sentencepiece.SentencePieceProcessor) -> list[tuple[list[int], list[int]]]:
    """Groups found from character offsets, for texts whose tokens hold whole characters."""
    if not text:
        return []
    found = first.encode(" " + text, add_special_tokens=False)
    ends_a, pieces, ends_b = [end for _, end in found.offsets], second.encode(text, out_type=str), []
    for piece in pieces:
        ends_b.append((ends_b or [0])[-1] + (1 if piece.startswith("<0x") else len(piece)))
    ids_b, groups = second.encode(text), []
    last = 0
    for end in sorted(set(ends_a) & set(ends_b)):
        groups.append(([i for i, e in zip(found.ids, ends_a) if last < e <= end], [i for i, e in zip(ids_b, ends_b) if last < e <= end]))
        last = end
    return groups


def test_groups_and_links_match_a_plain_alignment(spark, files):
    draw = random.Random(3)
    words = ["river", " ", "lamp-post", "unbelievable", "\n", "it's", "2048", "<|endoftext|>", "<s>", "\t", "é", "...", "Zürich", "  "]
    texts = [None, "", " ", "a", "\n\n", " " * 3000 + "end", "ab" * 20_000, *(" ".join(draw.choices(words, k=draw.randrange(1, 60))) for _ in range(60))]
    texts += texts[-3:]
    first, second = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    expected = [plain_groups(text, first, second) for text in texts]
    links = [Counter((a, b) for left, right in groups for a in left for b in right) for groups in expected]
    docs = Counter(pair for found in links for pair in found)
    best = {a: max(n for (other, _), n in docs.items() if other == a) for a, _ in docs}
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("text", "links")
    aligned = align_tokenizers(table, *files, text_col="links").cache()
    rows = {row["doc_id"]: row for row in aligned.collect()}
    weights = {row["doc_id"]: row for row in weigh_links(aligned).collect()}
    for i, groups in enumerate(expected):
        assert rows[i]["groups"] == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        assert (rows[i]["n_a"], rows[i]["n_b"], rows[i]["n_groups"]) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups))
        assert {(a, b): n for a, b, n in rows[i]["links"]} == links[i]
        sums = sum(links[i].values()), sum(n for p, n in links[i].items() if docs[p] == best[p[0]]), sum(n * docs[p] for p, n in links[i].items())
        assert (weights[i]["n_links"], weights[i]["n_best"], weights[i]["count_sum"]) == sums


def test_texts_that_a_tokenizer_changes_have_no_tokens(spark, files):
    table = spark.createDataFrame([(1, "a ▁ b"), (None, "a b")], "doc_id long, text string")
    found = {row["doc_id"]: (row["n_a"], row["groups"], row["links"]) for row in align_tokenizers(table, *files).collect()}
    assert found[1] == (0, "", []) and found[None][0] == 2
    assert weigh_links(align_tokenizers(table.limit(0), *files)).count() == 0
