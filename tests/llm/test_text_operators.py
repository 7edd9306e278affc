"""Text operators against public libraries, brute force and round trips, over small rows with odd values."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from subscriber_lake.llm import (
    byte_bpe,
    fingerprints,
    licenses,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    sharding,
    token_counts,
    toxicity,
)
from subscriber_lake.llm.labelled import held_out
from subscriber_lake.llm.text_batches import slices, tokenizer_file

# Made-up texts: empty, blank, long, repeated, with special strings and unusual white space.
TEXTS = [None, "", "  \n ", "one two three four five", "one two three four five", "a  b \n \n c  ",
         "<|endoftext|> I'll say 'S's 123 ²³ é ñ 日本語 👩‍👧\x1c\x85", "word " * 30_000, "x" * 5000,
         "\n".join("The same line stands here again." for _ in range(40))]


@pytest.fixture(scope="module")
def rows(spark):
    """Odd rows with a missing and a repeated id and extra columns named like results."""
    ids = [None, 1, 2, 3, 4, 5, 6, 7, 8, 8]
    data = [(i, t, "kept", 7) for i, t in zip(ids, TEXTS, strict=True)]
    return spark.createDataFrame(data, "doc_id long, text string, score string, n_tokens int")


def text_key(text):
    return text or ""


def test_token_counts_equal_the_library(rows):
    spec = tokenizer_file("byte_bpe_50k.json")
    library = token_counts.load_tokenizer(spec)
    for row in token_counts.count_tokens(rows, spec).collect():
        assert row.n_tokens == len(library.encode(text_key(row.text), add_special_tokens=False).ids)
        assert row.score == "kept"


def test_byte_bpe_equals_the_library_and_decodes_to_the_text(rows):
    import tiktoken

    data = tokenizer_file("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=token_counts.SPLIT_PATTERN,
                                mergeable_ranks=byte_bpe.parse_ranks(data), special_tokens={})
    for row in byte_bpe.decode_ids(byte_bpe.encode_texts(rows, data), data).collect():
        assert row.token_ids == library.encode_ordinary(text_key(row.text))
        assert bytes(row.decoded) == text_key(row.text).encode()


def test_slices_join_to_the_text():
    for text in filter(None, TEXTS):
        assert "".join(slices(text, 50)) == text


def test_packing_covers_every_id_once(rows):
    spec = tokenizer_file("word_bpe_49k.json")
    library = token_counts.load_tokenizer(spec)
    pieces = packing.pack_documents(rows, spec).collect()
    wanted = Counter(len(library.encode(text_key(t), add_special_tokens=False).ids) + 1 for t in TEXTS)
    assert Counter(p.doc_tokens for p in pieces if p.start == 0) == wanted
    assert sum(p.length for p in pieces) == sum(n * c for n, c in wanted.items())
    for sequence in {p.sequence_id for p in pieces}:
        at = 0
        for piece in sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset):
            assert piece.offset == at
            at += piece.length
        assert at <= 2048


def test_packed_ids_equal_the_library(spark):
    """Texts whose characters change when composed or lower-cased, special strings, and pieces of a long text."""
    spec = tokenizer_file("word_bpe_49k.json")
    library = token_counts.load_tokenizer(spec)
    texts = [*TEXTS, "\u1e96 H\u0331. A\u0301!! \u0130. x'S. don'T!' e.)) \u00c9.,  \u0391\u03a3. \ua7cb", "<|ENDOFTEXT|> a<|endoftext|>.",
             " ".join(chr(c) for c in range(32, 0xD800)), "".join(map(chr, range(32, 0x3000)))]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.pack_documents(df, spec, capacity=1000).collect()
    for n, text in enumerate(texts):
        ids = np.array([*library.encode(text_key(text), add_special_tokens=False).ids, 1], "<u4")
        own = sorted((p.start, p.length, p.ids_crc32) for p in pieces if p.doc_id == n)
        assert own == [(i, len(ids[i:i + 1000]), zlib.crc32(ids[i:i + 1000].tobytes())) for i in range(0, len(ids), 1000)]


def test_shards_are_even_and_permutation_inverts(rows):
    placed = sharding.assign_shards(rows, 3, ["doc_id", "text"]).collect()
    assert sorted(Counter(r.shard for r in placed).values()) == [3, 3, 4]
    for size in (1, 2, 5, 1000):
        permutation = sharding.Permutation(size, 3)
        places = permutation.place(np.arange(size))
        assert sorted(places) == list(range(size))
        assert (permutation.row(places) == np.arange(size)).all()


def test_near_duplicates_equal_brute_force(spark):
    rnd = random.Random(5)
    values = [rnd.getrandbits(64) for _ in range(60)]
    for _ in range(200):
        value = rnd.choice(values)
        for bit in rnd.sample(range(64), rnd.randint(0, 5)):
            value ^= 1 << bit
        values.append(value)
    root = list(range(len(values)))
    for a in range(len(values)):
        for b in range(a):
            if (values[a] ^ values[b]).bit_count() <= 4 and root[a] != root[b]:
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    df = spark.createDataFrame(list(enumerate(signed)), "id long, fp long")
    for limit in (5, 20_000):  # also with runs divided into blocks
        links = near_duplicates.near_links(df, run_limit=limit)
        components = near_duplicates.connected_components(links)
        found = {r.node: r.root for r in components.collect()}
        label = [found.get(v, v) for v in signed]
        assert len(set(zip(label, root, strict=True))) == len(set(label)) == len(set(root))


def test_near_duplicate_rows(rows):
    groups = near_duplicates.near_duplicate_groups(rows).collect()
    assert len(groups) == len(TEXTS)
    assert {r.component_id for r in groups if r.fingerprint == "0" * 16} == {1}
    kept = near_duplicates.keep_one_of_each_group(rows)
    assert kept.columns == rows.columns
    assert kept.count() == len({(r.component_id, r.fingerprint) for r in groups})  # one id stands for two texts


def test_fingerprints_tell_the_differing_paragraphs(rows):
    """Sets of every size and overlap, compared through their strings alone."""
    draw = np.random.default_rng(3)
    sets = []
    for size in (0, 1, 2, 3, 10, 100, 3000):
        base = draw.integers(0, 1 << 32, size, np.uint32)
        for changed in (0, 1, size // 4, size):
            sets.append(np.unique(np.r_[base[changed:], draw.integers(0, 1 << 32, changed, np.uint32)]))
    pairs = [(a, b) for a in sets for b in sets]
    texts = dict(zip(map(id, sets), fingerprints.Sketches.of(sets).texts(), strict=True))
    found, sizes = fingerprints.differing_paragraphs([texts[id(a)] for a, _ in pairs], [texts[id(b)] for _, b in pairs])
    for (a, b), digests, size in zip(pairs, found, sizes, strict=True):
        assert sorted(digests.tolist()) == sorted(set(a.tolist()) ^ set(b.tolist()))
        assert size == len(a) + len(b)


def test_both_likenesses_come_from_the_fingerprints(rows):
    result = fingerprints.edit_fingerprints(rows).collect()
    ordered = sorted(((i, text_key(t)) for i, t in zip([-1, 1, 2, 3, 4, 5, 6, 7, 8, 8], TEXTS, strict=True)))
    texts = [t for _, t in ordered]
    edited = [t[:len(t) - len(t) // 4] + u[:len(t) // 4] for t, u in zip(texts, texts[1:] + texts[:1], strict=True)]
    assert Counter(r.edited_sha256 for r in result) == Counter(hashlib.sha256(t.encode()).hexdigest() for t in edited)
    digests, edited = ([set(fingerprints.paragraph_digests(t).tolist()) for t in x] for x in (texts, edited))

    def shared(a, b):
        return 1 - len(a ^ b) / (len(a) + len(b)) if a or b else 1.0

    assert Counter((round(r.near_edited, 9), round(r.near_next, 9)) for r in result) == Counter(
        (round(shared(a, b), 9), round(shared(a, c), 9)) for a, b, c in zip(digests, edited, digests[1:] + digests[:1], strict=True))
    for r in result:
        assert fingerprints.likeness([r.fingerprint], [r.edited_fingerprint]) == [r.near_edited]


def test_rule_counts_and_binomial_tail(spark, rows):
    def counts(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:], strict=False))
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        return len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated)

    for r in quality_rules.text_measures(rows).collect():
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == counts(text_key(r.text))
    from pyspark.sql import functions as F

    tail = quality_rules.log_binomial_tail(F.lit(500).cast("long"), F.lit(3).cast("long"), 0.02)
    exact = math.log(sum(math.comb(500, i) * 0.02**i * 0.98 ** (500 - i) for i in range(4)))
    assert spark.range(1).select(tail.alias("t")).first().t == pytest.approx(exact)


def test_licences_are_found_and_other_texts_left(spark):
    notice = dict(licenses.TEMPLATES[::-1])["MIT"]
    df = spark.createDataFrame([(1, "Title\n\n" + notice), (2, "some words on rights"), (3, None)],
                               "doc_id int, text string")
    assert {(r.doc_id, r.license) for r in licenses.find_licenses(df).collect()} == {(1, "MIT")}


def test_licences_are_found_in_their_usual_layout_inside_long_documents(spark):
    # Made-up source files around the licence texts.
    code = "\n".join(f"int value{i} = compute(other{i}, {i});" for i in range(100))
    mit, gpl = licenses._MIT_GRANT.strip(), licenses._GPL_HEADER.strip()
    mit = mit.replace("conditions: The", "conditions:\n\nThe").replace("\nTHE SOFTWARE", "\n\nTHE SOFTWARE")
    gpl = gpl.replace("version. This", "version.\n\nThis").replace("details. You", "details.\n\nYou")
    starred = "/*\n" + "\n".join(f" * {line}".rstrip() for line in gpl.split("\n")) + "\n */"
    put_in = mit.replace("subject to the following", "subject to the added words of one more owner and the following")
    df = spark.createDataFrame([
        (1, f"{mit}\n\n{code}"), (2, f"{code}\n{starred}\n{code}"), (3, f"{code}\n{put_in}\n{code}\n{mit}"),
        (4, "The tool is small. It is released under the MIT License. Please tell us what you think of it."),
        (5, code)], "doc_id int, text string")
    found = sorted((r.doc_id, r.passage, r.license, r.dice > 0.9) for r in licenses.find_licenses(df).collect())
    assert found == [(1, 0, "MIT", True), (2, 0, "GPL-3.0", True), (3, 0, "MIT", True), (3, 1, "MIT", True),
                     (4, 0, "MIT", True)]


def test_each_licence_is_told_from_its_relatives(spark):
    around = " ".join(f"word{i}" for i in range(50))
    df = spark.createDataFrame([(i, f"{around}\n{text}\n{around}") for i, (_, text) in enumerate(licenses.TEMPLATES)],
                               "doc_id int, text string")
    found = sorted((r.doc_id, r.license) for r in licenses.find_licenses(df).collect())
    assert found == [(i, name) for i, (name, _) in enumerate(licenses.TEMPLATES)]
    assert {"GPL-2.0", "LGPL-3.0", "AGPL-3.0", "CC-BY-NC-4.0", "BSD-3-Clause"} <= {name for _, name in found}


@pytest.mark.parametrize(("learn", "score", "label"), [
    (toxicity.learn_toxicity, toxicity.score_toxicity, "toxic"),
    (quality_classifier.learn_quality, quality_classifier.score_quality, "quality")])
def test_classifiers_take_odd_rows_and_missing_labels(spark, rows, learn, score, label):
    none = spark.createDataFrame([], f"doc_id long, {label} int")
    one = spark.createDataFrame([(3, 1), (None, 0), (99, None)], none.schema)
    for labels in (none, one):
        scores = [r.score for r in score(rows, learn(rows, labels)).collect()]
        assert len(scores) == len(TEXTS)
        assert all(0 <= s <= 1 for s in scores)


def test_empty_tables_give_empty_results(rows):
    empty = rows.limit(0)
    spec = tokenizer_file("word_bpe_49k.json")
    for result in (packing.pack_documents(empty, spec), sharding.assign_shards(empty, 3, ["doc_id"]),
                   near_duplicates.near_duplicate_groups(empty), fingerprints.edit_fingerprints(empty),
                   near_duplicates.keep_one_of_each_group(empty), licenses.find_licenses(empty)):
        assert result.count() == 0


@pytest.mark.parametrize(("learn", "score", "label", "part", "recall", "precision"), [
    (toxicity.learn_toxicity, toxicity.score_toxicity, "toxic", (3, 1), 0.85, 0.9),
    (quality_classifier.learn_quality, quality_classifier.score_quality, "quality", (4, 2), 0.9, 0.9)])
def test_held_out_accuracy(spark, learn, score, label, part, recall, precision):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    unseen = docs.join(labels.select("doc_id", label), "doc_id").where(held_out("doc_id", *part)).select("doc_id", "text", label)
    rows = score(unseen, learn(docs, labels)).collect()
    found = {r.doc_id for r in rows if r.score >= 0.7}
    true = {r.doc_id for r in rows if r[label] == 1}
    assert len(found & true) >= recall * len(true)
    assert len(found & true) >= precision * len(found)
