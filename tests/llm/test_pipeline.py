"""Tests that each pipeline stage removes its seeded bad data and preserves clean documents."""

import random
import shutil
from collections import defaultdict
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from terracetalk.llm.queries import END_OF_TEXT, load_corpus_codec
from terracetalk.storage.files import Folder
from terracetalk.storage.scratch import ensure_checkpoint_dir
from tests.llm.corpus import SYLLABLES, generate_text

TOXIC_DOC_IDS = {*range(0, 240, 6), 300}
NO_LANGUAGE_DOC_IDS = {301, 302, 303, 304}
COPIES = (305, 306)
NEAR_COPY = 307
QUOTING = 308
UNNAMED = 309
REPEATED = 310
VERY_LONG = 311

TEXT, LONG = pa.string(), pa.int64()
PASSTHROUGH_COLUMNS = dict.fromkeys(
    ["toxicity", "lang_score", "removed_lines", "document", "row"], "own"
)
DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": LONG, "text": TEXT, "lang": TEXT, "source": TEXT, "n_chars": LONG}
    | dict.fromkeys(PASSTHROUGH_COLUMNS, TEXT)
)


def write_source(source_dir, rows, labelled_ids):
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": lang,
            "n_chars": len(text or ""),
            **PASSTHROUGH_COLUMNS,
        }
        for doc_id, text, lang in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA), source_dir / "documents.parquet"
    )
    labels = [
        pa.array(labelled_ids, LONG),
        pa.array([int(doc_id in TOXIC_DOC_IDS) for doc_id in labelled_ids], LONG),
    ]
    pq.write_table(pa.table(labels, ["doc_id", "toxic"]), source_dir / "labels.parquet")
    return str(source_dir)


@pytest.fixture(scope="module")
def planted():
    rng = random.Random(1)

    def generate_document(lang, toxic=False):
        return "\n".join(generate_text(rng, 60, lang, toxic) for _ in range(3))

    languages = rng.choices(list(SYLLABLES), k=240)
    rows = [
        (doc_id, generate_document(lang, doc_id in TOXIC_DOC_IDS), lang)
        for doc_id, lang in enumerate(languages)
    ]
    return [
        *rows,
        (300, generate_document("aa", toxic=True), "aa"),
        *[
            (301, None, "aa"),
            (302, "", None),
            (303, "12 + 34", "bb"),
            (304, "日本語の文章", None),
        ],
        *[(doc_id, *rows[1][1:]) for doc_id in COPIES],
        (NEAR_COPY, rows[2][1].replace("\n", "  "), rows[2][2]),
        (
            QUOTING,
            f"{generate_document(rows[3][2])}\n{rows[3][1].splitlines()[1]}",
            rows[3][2],
        ),
        (UNNAMED, generate_document("cc"), None),
        *[(REPEATED, generate_document("bb"), "bb")] * 2,
        (VERY_LONG, "\n".join(generate_document("aa") for _ in range(2500)), "aa"),
    ]


@pytest.fixture(scope="module")
def folders(spark, planted, tmp_path_factory):
    source_dir = write_source(tmp_path_factory.mktemp("corpus"), planted, range(240))
    output_dir = tmp_path_factory.mktemp("stages")
    corpus_pipeline.write_stages(spark, source_dir, str(output_dir))
    return source_dir, output_dir


@pytest.fixture(scope="module")
def stages(folders):
    return [pq.read_table(folders[1] / name) for name, _ in corpus_pipeline.STAGES]


def test_each_stage_drops_only_expected_documents(planted, stages):
    ids_by_stage = [
        {row[0] for row in planted},
        *(set(stage["doc_id"].to_pylist()) for stage in stages),
    ]
    dropped_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids == [
        TOXIC_DOC_IDS,
        NO_LANGUAGE_DOC_IDS,
        set(),
        {*COPIES, NEAR_COPY},
        set(),
    ]
    assert len(stages[3]) == len(ids_by_stage[4])


def test_stages_preserve_schema_and_apply_updates(planted, stages):
    assert all(stage.schema.equals(DOCUMENT_SCHEMA) for stage in stages[:-1])
    expected = {doc_id: (text, lang) for doc_id, text, lang in planted}
    expected[QUOTING] = (expected[QUOTING][0].rpartition("\n")[0], expected[3][1])
    expected[UNNAMED] = (expected[UNNAMED][0], "cc")
    for row in stages[3].to_pylist():
        assert (row["text"], row["lang"]) == expected[row["doc_id"]]
        assert (
            row["n_chars"] == len(row["text"])
            and PASSTHROUGH_COLUMNS.items() <= row.items()
        )


def test_sequences_contain_each_retained_document_exactly_once(folders, stages):
    sequences = pq.read_table(folders[1] / corpus_pipeline.SEQUENCES).to_pylist()
    pieces = [
        (piece, sequence["ids"])
        for sequence in sequences
        for piece in sequence["pieces"]
    ]
    tokens_by_doc = defaultdict(list)
    for piece, token_ids in sorted(pieces, key=lambda pair: pair[0]["token_start"]):
        tokens_by_doc[piece["doc_id"]] += token_ids[piece["sequence_offset"] :][
            : piece["n_tokens"]
        ]
    retained_docs = stages[3].to_pydict()
    token_ids = load_corpus_codec().encode(
        pa.array([text + END_OF_TEXT for text in retained_docs["text"]])
    )
    assert sorted(tokens_by_doc.items()) == sorted(
        zip(retained_docs["doc_id"], token_ids.to_pylist())
    )


def test_rerun_skips_completed_stages(spark, folders):
    mock_stages = [(name, mock.Mock()) for name, _ in corpus_pipeline.STAGES]
    with mock.patch.object(corpus_pipeline, "STAGES", mock_stages):
        corpus_pipeline.write_stages(spark, folders[0], str(folders[1]))
    assert not any(stage.called for _, stage in mock_stages)


def test_stage_without_success_marker_is_recomputed(spark, folders, stages, tmp_path):
    output_dir = shutil.copytree(
        folders[1], tmp_path / "out", ignore=shutil.ignore_patterns("line_*")
    )
    ignore_markers = shutil.ignore_patterns("_SUCCESS", "._SUCCESS.crc")
    shutil.copytree(
        folders[1] / "line_dedup", output_dir / "line_dedup", ignore=ignore_markers
    )
    corpus_pipeline.write_stages(spark, folders[0], str(output_dir))
    assert (output_dir / "line_dedup/_SUCCESS").exists()
    assert pq.read_table(output_dir / "line_dedup").sort_by("doc_id") == stages[
        2
    ].sort_by("doc_id")


def test_near_duplicates_are_still_dropped_after_line_dedup(spark, tmp_path):
    rng = random.Random(2)
    texts = ["\n".join(generate_text(rng, 100) for _ in range(30)) for _ in range(100)]
    near_duplicates = [text.replace(" ", " changed", 1) for text in texts]
    source_dir = write_source(
        tmp_path, [(*row, "aa") for row in enumerate(texts + near_duplicates)], []
    )
    with mock.patch.object(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[2:4]):
        retained_texts = {
            row.doc_id: row.text
            for row in corpus_pipeline.run(spark, source_dir).collect()
        }
    assert [retained_texts.pop(doc_id) for doc_id in range(100)] == texts
    assert len(retained_texts) <= 5


@pytest.mark.parametrize(
    ("rows", "packed"),
    [([], []), ([(1, None, None), (None, "kalo mine", None)], [None])],
    ids=["no documents", "nothing to learn from"],
)
def test_handles_empty_and_unlabelled_corpora(spark, tmp_path, rows, packed):
    checkpoint_dir = Folder(spark, ensure_checkpoint_dir(spark))
    entries_before = set(checkpoint_dir.names())
    conf_before = spark.conf.getAll
    result_df = corpus_pipeline.run(spark, write_source(tmp_path, rows, []))
    assert spark.conf.getAll == conf_before
    assert [row.doc_id for row in result_df.collect()] == packed
    assert (
        len(set(checkpoint_dir.names()) - entries_before) == 1
    ), "only the result stays in the shared folder"
