from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from editatlas.literals import small_table
from editatlas.llm.packing import (
    SequenceLimits,
    Piece,
    explode_pieces,
    pack_examples,
    place,
)
from editatlas.llm.queries import packed_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    unpack_token_ids,
    compute_checksum,
    documents,
    encode,
    read_parquet_rows,
    generate_sentence,
)

SIZES = st.integers(1, 30)


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 40), SIZES)),
    st.builds(
        SequenceLimits, SIZES, st.integers(1, 5), SIZES, st.none() | st.integers(0, 5)
    ),
)
def test_packs_every_token_exactly_once_within_limits(examples, limits):
    inputs = [
        Piece(n, 0, prompt + loss, loss) for n, (prompt, loss) in enumerate(examples)
    ]
    sequences = place(inputs, limits)
    for sequence in sequences:
        usage = map(sum, zip(*(piece.demand for piece in sequence)))
        assert sequence and all(
            amount <= limit for amount, limit in zip(usage, limits.capacity)
        )

    def expand_tokens(pieces):
        return sorted(
            (p.example, p.start + n, n >= p.length - p.loss_tokens)
            for p in pieces
            for n in range(p.length)
        )

    pieces = [piece for sequence in sequences for piece in sequence]
    assert expand_tokens(pieces) == expand_tokens(inputs)
    if limits.max_padding is None:
        within_limits = [
            p
            for p in inputs
            if p.length <= limits.tokens and p.loss_tokens <= limits.loss_tokens
        ]
        assert set(within_limits) <= set(pieces)


def test_packs_complementary_examples_together():
    loss_heavy = [Piece(n, 0, 40, 25) for n in range(10)]
    prompt_heavy = [Piece(n, 0, 60, 5) for n in range(10, 20)]
    assert (
        len(
            place(
                loss_heavy + prompt_heavy,
                SequenceLimits(tokens=100, segments=2, loss_tokens=30),
            )
        )
        == 10
    )


def test_excludes_prompt_tokens_from_loss(spark):
    # Synthetic instructions and answers.
    rows = [
        (n, generate_sentence(n, n % 7) or None, generate_sentence(-n, n % 11))
        for n in range(60)
    ]
    examples_df = small_table(spark, rows, "doc_id long, question string, text string")
    loss_spans = defaultdict(list)
    for sequence in pack_examples(
        examples_df, 1, SequenceLimits(64, 3, 24), "question"
    ).collect():
        ids = unpack_token_ids(sequence.ids)
        assert len(ids) <= 64 and len(sequence.pieces) <= 3
        assert sum(piece.loss_tokens for piece in sequence.pieces) <= 24
        for piece in sequence.pieces:
            end = piece.offset + piece.length
            loss_spans[piece.doc_id].append(
                (piece.start, ids[end - piece.loss_tokens : end])
            )
    for doc_id, _, text in rows:
        assert [i for _, ids in sorted(loss_spans[doc_id]) for i in ids] == [
            *encode(text),
            1,
        ]


def test_edge_case_rows_round_trip(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (20, generate_sentence(1, 50_000)),
    ]
    pieces = explode_pieces(
        pack_examples(documents(spark, rows + [(21, "twice")] * 2), 1)
    ).collect()
    actual = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        actual[piece.doc_id] += unpack_token_ids(piece.ids)
    assert actual == {i: [*encode(text), 1] for i, text in rows} | {
        21: [*encode("twice"), 1] * 2
    }
    assert pack_examples(documents(spark, []), 1).collect() == []


def test_query_covers_all_documents_with_under_one_percent_padding(spark, small_data):
    ids_by_doc = {
        doc["doc_id"]: [*encode(doc["text"]), 1]
        for doc in read_parquet_rows(small_data, "documents")
    }
    pieces = packed_pieces(spark, small_data).collect()
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces):
        ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (doc_lengths[piece.doc_id], len(ids))
        assert piece.ids_crc32 == compute_checksum(
            ids[piece.start : piece.start + piece.length]
        )
        doc_lengths[piece.doc_id] += piece.length
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) == 2048
    assert sum(sequence_lengths.values()) > 0.99 * 2048 * len(sequence_lengths)
