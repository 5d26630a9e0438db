from collections import defaultdict
from dataclasses import replace
from itertools import combinations

from feedgauge.llm import near_dedup
from feedgauge.llm.linking import link_members
from feedgauge.llm.near_dedup import drop_near_duplicates, near_duplicate_classes
from feedgauge.llm.queries import near_duplicates
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    replace_words,
    reference_words,
    generate_text,
)


def test_sample_clusters_all_similar_pairs_and_no_unrelated_documents(
    spark, sample_dir, sample_documents
):
    shingles, docs_by_shingle = {}, defaultdict(list)
    for doc_id, row in sample_documents.items():
        words = reference_words(row["text"])
        shingles[doc_id] = {
            hash(tuple(words[i : i + 5])) for i in range(max(len(words) - 4, 1))
        }
        for shingle in shingles[doc_id]:
            docs_by_shingle[shingle].append(doc_id)
    pairs = {
        pair
        for doc_ids in set(map(tuple, docs_by_shingle.values()))
        for pair in combinations(doc_ids, 2)
    }
    jaccard = {
        (a, b): len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])
        for a, b in pairs
    }
    rows = near_duplicates(spark, sample_dir).collect()
    class_ids = {row.doc_id: row.class_id for row in rows}
    assert len(rows) == len(sample_documents)
    assert all(
        class_ids[a] == class_ids[b]
        for (a, b), similarity in jaccard.items()
        if similarity >= 0.8
    )
    related_ids = {
        doc_id
        for pair, similarity in jaccard.items()
        if similarity >= 0.2
        for doc_id in pair
    }
    assert {row.doc_id for row in rows if row.is_duplicate} <= related_ids
    assert all(row.is_duplicate == (row.class_id < row.doc_id) for row in rows)


def test_matches_are_verified_by_alignment_and_clustered_transitively(spark):
    text = generate_text("text", 500)
    other_text = generate_text("other", 500)
    footer = generate_text("footer", 60)
    halves = generate_text("first", 250), generate_text("second", 250)
    texts = [text, replace_words(text, *range(100)), replace_words(text, *range(180))]
    texts += [
        other_text,
        replace_words(other_text, *range(399, 500)),
        " ".join(halves),
        " ".join(halves[::-1]),
    ]
    texts += ["***", "###", "***", "Two words", "two, WORDS!"]
    texts += [f"{generate_text(i, 30)} {footer}" for i in range(12, 100)]
    texts += [
        replace_words(generate_text("family", 150), i % 150, 7 * i % 150, mark=i)
        for i in range(100, 700)
    ]
    rows = sorted(near_duplicate_classes(documents(spark, texts)).collect())
    expected = [0, 0, 0, 3, 4, 5, 6, 7, 8, 7, 10, 10, *range(12, 100), *[100] * 600]
    assert [row.class_id for row in rows] == expected


def test_links_near_duplicates_when_all_bucket_leaders_are_dissimilar(spark):
    # The texts and their edited copies are synthetic test data.
    originals = [generate_text(i, 300) for i in range(40)]
    copies = [replace_words(text, *range(5, 300, 10)) for text in originals]
    leaders = [
        f"{text} {generate_text((i, n), 80)}"
        for i, text in enumerate(originals)
        for n in range(8)
    ]
    texts = [*leaders, *originals, *copies]
    rows = sorted(near_duplicate_classes(documents(spark, texts)).collect())
    class_ids = [row.class_id for row in rows]
    assert sum(a == b for a, b in zip(class_ids[-80:-40], class_ids[-40:])) == 40
    assert class_ids[-40:] == list(range(len(leaders), len(leaders) + 40))


def test_documents_that_only_share_a_footer_are_not_paired(spark, monkeypatch):
    candidate_counts = []

    def link_members_spy(members, similarity, store):
        def count_and_verify(pairs_df):
            candidate_counts.append(pairs_df.count())
            return similarity.verified(pairs_df)

        return link_members(
            members, replace(similarity, verified=count_and_verify), store
        )

    monkeypatch.setattr(near_dedup, "link_members", link_members_spy)
    footer = generate_text("footer", 12)
    texts = [f"{generate_text(i, 40)} {footer}" for i in range(2000)]
    texts += [replace_words(texts[7], 3, 20), footer, f"{footer} again"]
    rows = near_duplicate_classes(documents(spark, texts)).collect()
    assert {row.doc_id: row.class_id for row in rows if row.is_duplicate} == {
        2000: 7,
        2002: 2001,
    }
    assert sum(candidate_counts) < 20 * len(texts)


def test_long_shared_passage_produces_few_candidate_pairs(spark, monkeypatch):
    candidate_counts = []

    def link_members_spy(members, similarity, store):
        def count_and_verify(pairs_df):
            candidate_counts.append(pairs_df.count())
            return similarity.verified(pairs_df)

        return link_members(
            members, replace(similarity, verified=count_and_verify), store
        )

    monkeypatch.setattr(near_dedup, "link_members", link_members_spy)
    # Synthetic texts, plus one near-duplicate at exactly the maximum allowed edit distance.
    passage = generate_text("passage", 60)
    texts = [f"{passage} {generate_text(i, 40)}" for i in range(400)]
    texts.append(replace_words(texts[399], *range(40, 60)))
    rows = near_duplicate_classes(documents(spark, texts)).collect()
    assert {row.doc_id: row.class_id for row in rows if row.is_duplicate} == {400: 399}
    assert sum(candidate_counts) < 20 * len(texts)


def test_assigns_classes_to_edge_case_rows(odd_documents):
    rows = near_duplicate_classes(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    duplicates = [(row.doc_id, row.class_id) for row in rows if row.is_duplicate]
    assert sorted(duplicates, key=str) == [(2, 1), (4, 4), (None, 4)]


def test_deduplication_keeps_one_row_per_class(odd_documents):
    rows = drop_near_duplicates(odd_documents).collect()
    assert sorted((row.doc_id for row in rows), key=str) == [
        -(2**63),
        1,
        3,
        4,
        4,
        5,
        2**63 - 1,
        None,
    ]
    assert_columns_preserved(rows)


def test_empty_input_returns_no_rows(no_documents):
    assert near_duplicate_classes(no_documents).collect() == []
