from itertools import pairwise, product

import numpy as np
import pytest

from haulcast.llm import packing
from haulcast.llm.packing import assemble_sequences, hilbert_keys, pack_documents
from haulcast.llm.tokenizing import ID_TYPE
from tests.llm.made_up import (
    create_corpus_df,
    document,
    sorted_rows,
    is_junk,
    make_corpus,
)


def collect_in_packing_order(packed_df):
    return sorted(
        packed_df.collect(), key=lambda segment: (segment.sequence_id, segment.offset)
    )


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 5), (3, 3), (6, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_segments_fill_sequences_and_reconstruct_all_documents(
    odd_documents, odd_rows, encoder, ids_of, tight_limits
):
    packed_df = pack_documents(odd_documents, encoder, 1, length=200)
    segments = collect_in_packing_order(packed_df)
    token_stream = []
    documents = []
    for segment in segments:
        ids = np.frombuffer(segment.ids, ID_TYPE).tolist()
        if segment.start == 0:
            documents.append((segment.doc_id, segment.doc_tokens, []))
        assert divmod(len(token_stream), 200) == (segment.sequence_id, segment.offset)
        assert 0 < len(ids) == segment.length <= 200 - segment.offset
        assert (segment.doc_id, segment.start) == (
            documents[-1][0],
            len(documents[-1][2]),
        )
        token_stream += ids
        documents[-1][2].extend(ids)
    expected = [
        (row["doc_id"], len(ids) + 1, [*ids, 1])
        for row in odd_rows
        for ids in [ids_of(row["text"])]
    ]
    assert sorted_rows(documents) == sorted_rows(expected)
    sort_keys = [
        (segment.curve_key, segment.doc_id is None, segment.doc_id or 0)
        for segment in segments
    ]
    assert sort_keys == sorted(sort_keys)

    sequences = sorted(assemble_sequences(packed_df, 200, pad_id=7).collect())
    padding = [7] * (-len(token_stream) % 200)
    assert (
        np.frombuffer(b"".join(row.ids for row in sequences), ID_TYPE).tolist()
        == token_stream + padding
    )
    assert [doc_id for row in sequences for doc_id in row.doc_ids] == [
        segment.doc_id for segment in segments
    ]


def test_packing_groups_similar_documents_regardless_of_row_order_and_partitioning(
    spark, encoder
):
    rows = [row for row in make_corpus(400) if not is_junk(row["doc_id"])]
    segments = collect_in_packing_order(
        pack_documents(create_corpus_df(spark, rows), encoder, 1)
    )
    assert segments == collect_in_packing_order(
        pack_documents(create_corpus_df(spark, rows[::-1], partitions=1), encoder, 1)
    )
    lang_by_doc_id = {row["doc_id"]: row["lang"] for row in rows}
    packed_langs = [
        lang_by_doc_id[segment.doc_id] for segment in segments if segment.start == 0
    ]
    assert np.mean([left == right for left, right in pairwise(packed_langs)]) > 0.85


def test_sort_merge_fallback_matches_hash_join(
    odd_documents, encoder, monkeypatch, capsys
):
    hash_join_df = pack_documents(odd_documents, encoder, 1)
    monkeypatch.setattr(packing, "HASHED_POSITIONS", 1)
    sort_merge_df = pack_documents(odd_documents, encoder, 1)
    sort_merge_df.explain()
    assert "ShuffledHashJoin" not in capsys.readouterr().out
    assert collect_in_packing_order(sort_merge_df) == collect_in_packing_order(
        hash_join_df
    )


def test_handles_empty_input_and_power_of_two_sequence_length(
    spark, encoder, no_documents
):
    assert pack_documents(no_documents, encoder, 1).collect() == []
    (sequence,) = assemble_sequences(
        pack_documents(create_corpus_df(spark, [document(1, "a b c")]), encoder, 1)
    ).collect()
    assert sequence.n_tokens == len(sequence.ids) // 4 == 4
