"""Extract the main text of web pages with a conditional random field (CRF) over their leaf blocks.

The CRF is trained on labelled pages: ``html`` paired with the expected ``text``. Labels can be written by hand or
derived from pages whose markup identifies the article. The model combines a block's ancestor tags and text with the
labels of its neighbours, so it keeps short lines within an article and drops long lines within navigation menus.
"""

from collections.abc import Callable
from itertools import chain, compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartercast.llm.arrays import offsets_from_sizes, from_lists
from quartercast.llm.batches import map_texts
from quartercast.llm.crf import ChainModel
from quartercast.llm.frames import bounded_sample, working_tables
from quartercast.llm.html_blocks import block_features, leaf_blocks

MAX_TRAINING_BLOCKS = 40_000
EXAMPLE_TYPE = pa.list_(
    pa.struct({"features": pa.list_(pa.string()), "main": pa.bool_()})
)


def _map_pages(extract_fn: Callable[[str | None], str]) -> Column:
    return map_texts(
        lambda pages: pa.array(map(extract_fn, pages.to_pylist()), pa.string()),
        "html",
        "string",
    )


def marked_article(html: str | None) -> str:
    """Return the text of the blocks inside ``article`` or ``main``, excluding boilerplate and link-heavy blocks."""
    return "\n".join(
        text
        for text, link_chars, element in leaf_blocks(html)
        if "article" in element.marks
        and not element.is_furniture
        and 3 * link_chars < 2 * len(text)
    )


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Return ``html, text`` for the pages whose markup identifies an article."""
    return pages.select("html", _map_pages(marked_article).alias("text")).filter(
        F.col("text") != ""
    )


def _build_training_examples(pages: pa.Array, articles: pa.Array) -> pa.Array:
    """Pair each block's features with a label indicating whether it matches a line of the expected text."""
    examples = []
    for html, article in zip(pages.to_pylist(), articles.to_pylist(), strict=True):
        blocks, article_lines = leaf_blocks(html), set((article or "").split("\n"))
        labels = [block.text in article_lines for block in blocks]
        examples.append(list(zip(block_features(blocks), labels, strict=True)))
    return pa.array(examples, EXAMPLE_TYPE)


def fit_extractor(
    labelled_pages: DataFrame, max_blocks: int = MAX_TRAINING_BLOCKS
) -> ChainModel:
    """Fit the CRF on labelled pages. A block is main text if it equals a line of the page's ``text``.

    Pages are parsed on the executors. Training uses a sample of whole pages totalling at most ``max_blocks`` blocks.
    If there are no labelled pages, the resulting model extracts no text.
    """
    examples_col = F.arrow_udf(
        _build_training_examples,
        "array<struct<features: array<string>, main: boolean>>",
    )("html", "text")
    with working_tables() as materializer:
        parsed_df = materializer(
            labelled_pages.select(
                F.xxhash64("html", "text").alias("page"), examples_col.alias("blocks")
            )
        )
        avg_blocks = max(parsed_df.agg(F.avg(F.size("blocks"))).first()[0] or 1, 1)
        sampled_df = bounded_sample(
            parsed_df, ["page"], int(max_blocks / avg_blocks) + 1
        )
        running_total = F.sum(F.size("blocks")).over(
            Window.orderBy("page").rowsBetween(Window.unboundedPreceding, 0)
        )
        sample = (
            sampled_df.withColumn("so_far", running_total)
            .filter(F.col("so_far") <= max_blocks)
            .toArrow()
            .sort_by("page")
        )
    blocks, offsets = from_lists(sample["blocks"].combine_chunks())
    return ChainModel.fit(
        blocks.field("features").to_pylist(),
        np.array(blocks.field("main"), int),
        offsets,
    )


def predict_main_texts(model: ChainModel, pages: pa.Array) -> pa.Array:
    """Return the blocks of each page that Viterbi decoding labels as main text, joined by newlines."""
    page_blocks = list(map(leaf_blocks, pages.to_pylist()))
    offsets = offsets_from_sizes(list(map(len, page_blocks)))
    labels = model.decode(
        list(chain.from_iterable(map(block_features, page_blocks))), offsets
    ).tolist()
    main_blocks = (
        compress(page, labels[start:end])
        for page, (start, end) in zip(page_blocks, pairwise(offsets), strict=True)
    )
    return pa.array(
        ["\n".join(block.text for block in page) for page in main_blocks], pa.string()
    )


def extract_main_text(pages: DataFrame, model: ChainModel) -> DataFrame:
    """Return ``page_id, url, text, n_chars`` for each row of ``pages``, extracted from its full ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined by newlines. Null or
    empty pages, and pages with no article, produce an empty string. Malformed HTML is parsed on a best-effort basis.
    """
    text = map_texts(lambda html: predict_main_texts(model, html), "html", "string")
    return pages.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )
