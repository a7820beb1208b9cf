"""Test substring deduplication against brute-force window counts, and that repeats are maximal and complete."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from brokerlake.llm import queries
from brokerlake.llm.anchors import Segmenter
from brokerlake.llm.batches import flat_view
from brokerlake.llm.repeats import ANCHOR_BYTES, remove_repeats, find_repeat_groups
from brokerlake.llm.suffix_array import build_suffix_array, find_maximal_repeats
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    rows_by_id,
    random_text,
    sha256,
    spaced_words,
)


def brute_force(texts, length: int) -> list[tuple[list, bytes]]:
    """Return the removed spans and remaining bytes of each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    windows = [
        [hash(data[pos : pos + length]) for pos in range(len(data) - length + 1)]
        for data in encoded_texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    for data, doc_windows in zip(encoded_texts, windows):
        removed_mask = np.zeros(len(data), bool)
        for pos in (
            pos for pos, window in enumerate(doc_windows) if counts[window] > 1
        ):
            removed_mask[pos : pos + length] = True
        spans = [
            match.span() for match in re.finditer(b"\x01+", removed_mask.tobytes())
        ]
        results.append((spans, np.frombuffer(data, np.uint8)[~removed_mask].tobytes()))
    return results


def repeated_word_positions(texts, length: int) -> list[list[int]]:
    """Return, for each text, the word positions covered by a window that occurs at least twice."""
    windows = [
        [
            hash(tuple(words[pos : pos + length]))
            for pos in range(len(words) - length + 1)
        ]
        for words in map(spaced_words, texts)
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    starts = (
        [pos for pos, window in enumerate(doc_windows) if counts[window] > 1]
        for doc_windows in windows
    )
    return [
        sorted({pos + offset for pos in doc_starts for offset in range(length)})
        for doc_starts in starts
    ]


def make_overlapping_texts() -> list:
    """Build texts with duplicates, near duplicates, periodic runs and one passage in many contexts."""
    rng = random.Random(6)
    passage = random_text(1, 12)
    page = random_text(2, 150)
    texts = [
        *EDGE_CASE_TEXTS,
        page,
        page,
        page[:300] + "é" + page[300:],
        "ab" * 1500,
        "xyz" * 9,
        "q" * 24,
        "r" * 25,
    ]
    texts += [
        random_text(10 + n, 6) + passage + random_text(90 + n, 6) for n in range(60)
    ]
    texts += [
        "é" + random_text(3, 9) + "ä",
        "©" + random_text(3, 9) + "ö",
        page[:12],
        page[12:24],
    ]
    return texts + [
        "".join(rng.choices("01", weights=[6, 1], k=300)) for _ in range(12)
    ]


def test_report_matches_brute_force(spark, sample, sample_texts):
    word_positions = dict(
        zip(sample_texts, repeated_word_positions(sample_texts.values(), 50))
    )
    expected = {
        i: (
            i,
            len(text.encode()),
            len(text.encode()) - len(deduped),
            len(spans),
            sha256(deduped),
            len(word_positions[i]),
        )
        for (i, text), (spans, deduped) in zip(
            sample_texts.items(), brute_force(sample_texts.values(), 400)
        )
    }
    assert rows_by_id(queries.suffix_array_dedup(spark, sample)) == expected


@pytest.mark.parametrize("anchor_bytes", [ANCHOR_BYTES, 70])
def test_skewed_anchors_do_not_change_result(documents, anchor_bytes):
    texts = make_overlapping_texts()
    result = rows_by_id(remove_repeats(documents(texts), 24, anchor_bytes))
    assert [
        (result[i].spans, result[i].kept) for i in range(len(texts))
    ] == brute_force(texts, 24)
    assert all(
        row.kept_text == row.kept.decode(errors="replace") for row in result.values()
    )


def test_duplicate_passage_below_byte_threshold_is_reported_but_not_removed(documents):
    words = random_text(1, 51).split()
    too_short = random_text(2, 49)
    texts = [
        "one " + " ".join(words),
        "two more " + "\n".join(words) + " end",
        f"a {too_short}",
        f"b {too_short}",
        None,
    ]
    result = rows_by_id(remove_repeats(documents(texts), passage_words=50))
    actual = [
        (result[i].n_removed, result[i].n_repeated_words, result[i].passages)
        for i in range(len(texts))
    ]
    assert actual == [
        (0, 51, [(1, 52)]),
        (0, 51, [(2, 53)]),
        (0, 0, []),
        (0, 0, []),
        (0, 0, []),
    ]


@pytest.mark.parametrize("anchor_bytes", [ANCHOR_BYTES, 70])
def test_passages_match_repeated_word_positions(documents, anchor_bytes):
    texts = make_overlapping_texts() + [
        f"{random_text(5, 7)} variant{n} {random_text(6, 7)}" for n in range(400)
    ]
    result = rows_by_id(
        remove_repeats(documents(texts), 4000, anchor_bytes, passage_words=6)
    )
    actual = [
        [pos for passage in result[i].passages for pos in range(*passage)]
        for i in range(len(texts))
    ]
    assert actual == repeated_word_positions(texts, 6)


def test_handles_long_text_and_duplicate_rows(documents):
    long_text = random_text(1, 600_000)
    duplicate = random_text(2, 200)
    docs = documents(
        [
            f"{long_text}#{long_text[1000:3000]}#",
            duplicate,
            duplicate,
            "short",
            "short",
        ],
        ids=[1, None, None, 2, 2],
    )
    spans = Counter(
        (row.doc_id, *row.spans)
        for row in remove_repeats(docs).select("doc_id", "spans").collect()
    )
    assert spans == {
        (1, (1000, 3000), (len(long_text) + 1, len(long_text) + 2001)): 1,
        (None, (0, len(duplicate))): 2,
        (2,): 2,
    }


@pytest.mark.parametrize("anchor_bytes", [ANCHOR_BYTES, 70])
def test_groups_list_every_occurrence_and_cover_removed_spans(documents, anchor_bytes):
    passage = random_text(4, 300).upper()
    texts = [
        f"1{passage}2",
        f"33{passage}4{passage}",
        *make_overlapping_texts()[len(EDGE_CASE_TEXTS) + 4 :],
    ]
    encoded_texts = [text.encode() for text in texts]
    groups = defaultdict(set)
    covered = [set() for _ in texts]
    for group_id, length, doc_id, start in find_repeat_groups(
        documents(texts), 24, anchor_bytes
    ).collect():
        groups[group_id, encoded_texts[doc_id][start : start + length]].add(
            (doc_id, start)
        )
        covered[doc_id].update(range(start, start + length))
    assert len(groups) == len({group_id for group_id, _ in groups})
    for (_, repeat), positions in groups.items():
        pattern = re.compile(b"(?=" + re.escape(repeat) + b")")
        assert positions == {
            (i, match.start())
            for i, data in enumerate(encoded_texts)
            for match in pattern.finditer(data)
        }
    assert [
        repeat for (_, repeat), positions in groups.items() if min(positions)[0] == 0
    ] == [passage.encode()]
    assert covered == [
        {pos for span in spans for pos in range(*span)}
        for spans, _ in brute_force(texts, 24)
    ]


@pytest.mark.parametrize("seed", range(20))
def test_maximal_repeats_match_brute_force(seed):
    rng = random.Random(seed)
    texts = ["".join(rng.choices("ab", k=rng.randrange(25))) for _ in range(4)]
    data, offsets = flat_view(pa.array(texts))
    contexts = defaultdict(list)
    for doc_id, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + 3, len(text) + 1):
                left = text[max(start - 1, 0) : start] or doc_id
                right = text[end : end + 1] or doc_id
                contexts[text[start:end]].append((offsets[doc_id] + start, left, right))
    expected = [
        (len(repeat), list(positions))
        for repeat, (positions, lefts, rights) in (
            (repeat, zip(*matches)) for repeat, matches in contexts.items()
        )
        if len(set(lefts)) > 1 and len(set(rights)) > 1
    ]
    actual = find_maximal_repeats(build_suffix_array(data, offsets, 3), 3)
    assert sorted(
        (length, sorted(positions)) for length, positions in actual
    ) == sorted(expected)


def test_equal_windows_get_equal_anchors_regardless_of_position():
    texts = [random_text(n % 3, 9000, vocabulary=12)[n:] for n in range(5)] + [
        "",
        "z" * 5000,
    ]
    anchors_by_window = defaultdict(set)
    for text, segments in zip(texts, Segmenter(30, 8).cut(pa.array(texts)).to_pylist()):
        starts = [
            (s["offset"] + pos, s["anchor"])
            for s in segments
            for pos in range(s["length"] - 29)
        ]
        assert [start for start, _ in starts] == list(range(len(text) - 29))
        for start, anchor in starts:
            anchors_by_window[text[start : start + 30]].add(anchor)
    assert {len(anchors) for anchors in anchors_by_window.values()} == {1}
