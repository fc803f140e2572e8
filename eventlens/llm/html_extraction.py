"""Extract the main text of web pages by classifying blocks with a linear-chain conditional random field (CRF).

Block features cover ancestor tags, landmark, text, and position relative to the page's headline and main body of
prose. Transition scores let neighbouring blocks inform the label of a short line.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, length, lit

from eventlens.llm import arrays
from eventlens.llm.chain_crf import SEQUENCES_SCHEMA, ChainCrf
from eventlens.llm.fitting import bounded_sample
from eventlens.llm.frames import text_or_empty
from eventlens.llm.html_blocks import LANDMARK_TAGS, Block
from eventlens.llm.html_layout import Layout, extract_page_blocks

BLOCK_SEPARATOR = "\n\n"

# Prior weights, used to initialise training and as the fallback for features absent from the training data.
# The first transition matrix applies across containers, the second within a container.
PRIOR_MODEL = ChainCrf(
    weights={
        "bias": -1.0,
        "landmark:article": 4.0,
        "landmark:chrome": -10.0,
        "place:headline": 4.0,
        "place:core": 3.0,
        "place:under_core": 1.0,
        "place:like_core": 2.5,
        "place:outside": -2.0,
        "place:beyond_story": -6.0,
        "links:most": -4.0,
        "tag:h1": 2.0,
        "tag:p": 0.5,
    },
    transitions=[[[0.0, 0.0], [0.0, 0.0]], [[0.5, -0.5], [-0.5, 0.5]]],
)

_SEQUENCES_ARROW_SCHEMA = pa.schema(
    {
        "features": pa.list_(pa.list_(pa.string())),
        "edges": pa.list_(pa.int32()),
        "labels": pa.list_(pa.bool_()),
    }
)


def train_extractor(
    pages: DataFrame,
    main_text: str | None = None,
    max_pages: int = 1_000,
    max_bytes: int = 16 * 2**20,
) -> ChainCrf:
    """Train the CRF on a uniform sample of at most ``max_pages`` distinct pages and ``max_bytes`` of ``html``.

    ``main_text`` names the ground-truth text column, with blocks separated by blank lines. A page without ground truth
    is weakly labelled from its landmarks if it has an ``article`` or ``main`` element, and skipped otherwise. Each
    page is also added with its landmarks masked, so the model generalises to pages that have none.
    Returns ``PRIOR_MODEL`` if there are no labelled pages.
    """
    ground_truth = col(main_text) if main_text else lit(None)
    examples = pages.select(
        text_or_empty("html").alias("html"), ground_truth.cast("string").alias("truth")
    )
    candidates = examples.where(
        col("truth").isNotNull() | col("html").rlike(r"<(?i:article|main)\b")
    )
    sequences = bounded_sample(candidates, "html", max_pages, max_bytes).mapInArrow(
        _build_labelled_sequences, SEQUENCES_SCHEMA
    )
    sequences = sequences.toArrow()
    # Scale regularisation with sample size: pages from one site share a template, so extra pages add little evidence.
    return PRIOR_MODEL.fit(sequences, stiffness=0.05 * len(sequences))


def extract_main_text(pages: DataFrame, model: ChainCrf) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and its length in code points (``n_chars``) for each input row.

    Selected blocks are joined with blank lines in document order. Null, empty and textless pages produce an empty
    string, and malformed HTML is parsed on a best-effort basis. Each page is decoded whole and independently, with no
    shuffle, so null and duplicate ids do not affect the result.
    """

    @arrow_udf("STRING")
    def extract_text_udf(html: pa.Array) -> pa.Array:
        return pa.array(
            (_extract_page_text(page.as_py(), model) for page in html),
            pa.string(),
            size=len(html),
        )

    texts = pages.select(
        "page_id", "url", extract_text_udf(text_or_empty("html")).alias("text")
    )
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def _extract_page_text(html: str, model: ChainCrf) -> str:
    blocks = extract_page_blocks(html)
    # A misleading wrapper name, such as "sidebar-left", can cause a whole article to be classified as boilerplate.
    has_article = any("article" in block.element.ancestor_tags for block in blocks)
    is_misclassified = has_article and all(
        block.landmark == "chrome" for block in blocks
    )
    labels = model.decode(
        _block_features(blocks, with_landmarks=not is_misclassified),
        _edge_features(blocks),
    )
    return BLOCK_SEPARATOR.join(
        block.text for block, is_main in zip(blocks, labels) if is_main
    )


def _build_labelled_sequences(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.chunk_batches(batches, "html"):
        sequences = []
        for page in chunk.to_pylist():
            blocks = extract_page_blocks(page["html"])
            if page["truth"] is None:
                labels = _landmark_labels(blocks)
            else:
                ground_truth_texts = {
                    " ".join(text.split())
                    for text in page["truth"].split(BLOCK_SEPARATOR)
                }
                labels = [block.text in ground_truth_texts for block in blocks]
            if labels:
                feature_sets = (
                    _block_features(blocks),
                    _block_features(blocks, with_landmarks=False),
                )
                sequences += [
                    {
                        "features": features,
                        "edges": _edge_features(blocks),
                        "labels": labels,
                    }
                    for features in feature_sets
                ]
        yield pa.RecordBatch.from_pylist(sequences, _SEQUENCES_ARROW_SCHEMA)


def _landmark_labels(blocks: list[Block]) -> list[bool] | None:
    """Derive weak labels from ``article`` elements, falling back to ``main``. Link-heavy blocks are labelled false."""
    for tag in ("article", "main"):
        labels = [
            tag in block.element.ancestor_tags
            and block.landmark == "article"
            and _link_density_bucket(block) != "most"
            for block in blocks
        ]
        if any(labels):
            return labels
    return None


def _edge_features(blocks: list[Block]) -> list[int]:
    """Return 1 for each block that shares a container with the previous block, and 0 otherwise."""
    containers = [block.element.container for block in blocks]
    return [
        int(container is previous)
        for previous, container in zip([False, *containers], containers)
    ]


def _block_features(
    blocks: list[Block], with_landmarks: bool = True
) -> list[list[str]]:
    layout = Layout(blocks, with_landmarks)
    masked_tags = frozenset() if with_landmarks else LANDMARK_TAGS
    return [
        [
            "bias",
            f"tag:{'div' if block.element.tag in masked_tags else block.element.tag}",
            *[
                f"in:{tag}"
                for tag in block.element.ancestor_tags - masked_tags - {"body", "div"}
            ],
            f"landmark:{block.landmark if with_landmarks else None}",
            f"place:{layout.place(index)}",
            f"links:{_link_density_bucket(block)}",
            f"length:{min(len(block.text).bit_length(), 10)}",
            f"full_stop:{block.has_full_stop}",
            f"copyright:{'©' in block.text}",
        ]
        for index, block in enumerate(blocks)
    ]


def _link_density_bucket(block: Block) -> str:
    return (
        "none"
        if not block.linked_chars
        else "most" if block.linked_chars > 0.7 * len(block.text) else "some"
    )
