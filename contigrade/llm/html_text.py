"""Extract the main text of web pages by inferring each host's page template.

The method follows Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages" (2003). A page is a sequence
of tokens: the start and end of its block elements and its text blocks, each identified by its path in the page.
Tokens emitted by the same part of a template occur equally often on every page of the host, so tokens with equal
occurrence vectors form an equivalence class. Consistently ordered, properly nested classes make up the template, and
the remaining text fills its slots. Per-slot statistics then separate the article from adverts and notices.

Each page is parsed once. The scan task stages it in the shared directory, and only tokens and classes are shuffled.
Host-level results are then routed back to the staged pages by address.
"""

import itertools
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    inline,
    length,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from contigrade.functions.skew import salted_lookup
from contigrade.llm.batches import iter_rows, split_batches_by_size, to_batches
from contigrade.llm.html_pages import (
    Page,
    SlotStats,
    extract_article_text,
    hash_path,
    tokenise,
)
from contigrade.scratch import checkpoint_as_parquet, checkpoint_dataframe, new_work_dir
from contigrade.sources.files import task_filesystem

# A class is valid if it is properly nested and has the same token order on at least this fraction of its pages.
MIN_AGREEMENT = 0.9
# Bytes of HTML per batch of staged pages. Each batch is written and read back as a unit.
PAGE_BATCH_BYTES = 512 * 1024

LONGS = pa.list_(pa.int64())
INTS = pa.list_(pa.int32())
STAGED_PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string()}
    | dict.fromkeys(Page._fields, INTS)
    | {"tokens": LONGS, "slots": LONGS, "texts": pa.list_(pa.string())}
)
# For text tokens, ``slot`` is the slot that the token fills and ``chars`` is its character count.
OCCURRENCE_TYPE = pa.struct(
    {"token": pa.int64(), "count": pa.int32(), "slot": pa.int64(), "chars": pa.int32()}
)
ADDRESS_FIELDS = {"file": pa.int64(), "lot": pa.int32(), "place": pa.int32()}
OUTLINE_SCHEMA = pa.schema(
    ADDRESS_FIELDS | {"page_key": pa.int64(), "occurrences": pa.list_(OCCURRENCE_TYPE)}
)
CLASS_ORDER_SCHEMA = pa.schema({"class_id": pa.int64(), "order": pa.int64()})
PAGE_TEXT_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "text": pa.string(),
        "templated": pa.bool_(),
    }
)


def _count_token_occurrences(page: Page) -> list[tuple]:
    text_tokens = {}
    for owner, position, weight in zip(page.owners, page.places, page.weights):
        text_tokens.setdefault(page.tokens[position], (page.slots[owner], weight))
    return [
        (token, count, *text_tokens.get(token, (None, 0)))
        for token, count in Counter(page.tokens).items()
    ]


class StagedPages:
    """Tokenise ``pages`` (``page_id``, ``url``, ``html``) and stage them in one compressed Arrow file per task.

    ``outlines`` holds each page's address (``file``, batch index ``lot``, row index ``place``), its token
    ``occurrences``, and ``is_repeat``, which flags duplicates of another page on the same host. Tokens are scoped to
    their host, and a page without a host has no occurrences.
    """

    def __init__(self, pages: DataFrame):
        spark = pages.sparkSession
        self._filesystem, self._folder = filesystem, folder = task_filesystem(
            spark, new_work_dir(spark, "pages")
        )
        filesystem.create_dir(folder)

        def stage_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # Each task attempt writes its own file, so an address never points to another attempt's output.
            file_id = uuid.uuid4().int % 2**62
            options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
            with (
                filesystem.open_output_stream(f"{folder}/{file_id}") as stream,
                pa.ipc.new_file(stream, STAGED_PAGE_SCHEMA, options=options) as writer,
            ):
                for batch_idx, batch in enumerate(
                    split_batches_by_size(batches, "html", PAGE_BATCH_BYTES)
                ):
                    staged_rows, outlines = [], []
                    for row_idx, (page_id, url, host, html, page_key) in enumerate(
                        iter_rows([batch])
                    ):
                        page = tokenise(html, hash_path(0, host))
                        staged_rows.append((page_id, url, *page))
                        outlines.append(
                            (
                                file_id,
                                batch_idx,
                                row_idx,
                                page_key,
                                _count_token_occurrences(page) if host else [],
                            )
                        )
                    writer.write(
                        pa.record_batch(list(zip(*staged_rows)), STAGED_PAGE_SCHEMA)
                    )
                    yield pa.record_batch(list(zip(*outlines)), OUTLINE_SCHEMA)

        url = make_valid_utf8("url")
        host = lower(
            regexp_extract(
                url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1
            )
        )
        pages_with_host = pages.select(
            col("page_id").cast("long"),
            url.alias("url"),
            coalesce(host, lit("")).alias("host"),
            make_valid_utf8(coalesce("html", lit(""))).alias("html"),
        ).withColumn("page_key", xxhash64("host", "html"))
        outlines = checkpoint_as_parquet(
            pages_with_host.mapInArrow(stage_pages, from_arrow_schema(OUTLINE_SCHEMA)),
            "outlines",
        )

        address = struct(*ADDRESS_FIELDS)
        originals = outlines.groupBy("page_key").agg(
            when(F.count("*") > 1, F.min(address)).alias("original")
        )
        self._addresses = outlines.select(*ADDRESS_FIELDS)
        self.outlines = salted_lookup(
            outlines, originals.dropna(), ["page_key"], address, how="left"
        ).withColumn("is_repeat", address != coalesce("original", address))

    def visit(
        self, annotations: DataFrame, func: Callable, schema: pa.Schema, *columns: str
    ) -> DataFrame:
        """Apply ``func`` to every staged page and return the rows that it produces.

        ``annotations`` holds rows keyed by page address. ``func`` receives the list of a page's annotations without
        the address fields, followed by the page's staged ``columns``.
        """
        filesystem = self._filesystem
        folder = self._folder
        field_indices = [STAGED_PAGE_SCHEMA.get_field_index(name) for name in columns]

        def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            options = pa.ipc.IpcReadOptions(
                included_fields=field_indices, use_threads=False
            )
            for (file_id, batch_idx), batch_rows in itertools.groupby(
                iter_rows(batches), key=itemgetter(0, 1)
            ):
                with filesystem.open_input_file(f"{folder}/{file_id}") as stream:
                    staged_rows = list(
                        iter_rows(
                            [
                                pa.ipc.open_file(stream, options=options)
                                .get_batch(batch_idx)
                                .select(columns)
                            ]
                        )
                    )
                for row_idx, page_rows in itertools.groupby(
                    batch_rows, key=itemgetter(2)
                ):
                    yield from func(
                        [row[3:] for row in page_rows if row[3] is not None],
                        *staged_rows[row_idx],
                    )

        # The rows are small but expensive to process, so pin the partition count to stop Spark from coalescing.
        num_partitions = int(
            annotations.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return (
            self._addresses.unionByName(annotations, allowMissingColumns=True)
            .repartition(num_partitions, "file", "lot")
            .sortWithinPartitions(*ADDRESS_FIELDS)
            .mapInArrow(
                lambda batches: to_batches(process_partition(batches), schema),
                from_arrow_schema(schema),
            )
        )


def _hash_class_orders(
    tokens: list[int], token_classes: dict[int, tuple[int, int]]
) -> dict[int, int | None]:
    """Map each class to a hash of its token order on a page, or to None if the class is invalid on that page.

    ``token_classes`` maps each token to its class ID and that class's page count. A valid class repeats one sequence
    of its tokens, and each instance lies between two adjacent tokens of the enclosing instance. When two classes
    overlap without nesting, the one with fewer pages is invalidated, or on a tie the one with fewer tokens.
    """
    sequences, page_counts = defaultdict(list), {}
    for token in tokens:
        if token in token_classes:
            class_id, page_count = token_classes[token]
            sequences[class_id].append(token)
            page_counts[class_id] = page_count
    orders = {
        class_id: list(dict.fromkeys(sequence))
        for class_id, sequence in sequences.items()
    }
    valid_ids = {
        key
        for key, order in orders.items()
        if order * (len(sequences[key]) // len(order)) == sequences[key]
    }

    stack = []
    for token in tokens:
        class_id = token_classes[token][0] if token in token_classes else None
        if class_id not in valid_ids:
            continue
        if token == orders[class_id][0]:
            stack.append(class_id)
        while class_id in valid_ids and stack[-1] != class_id:
            invalid_id = min(
                stack[-1],
                class_id,
                key=lambda key: (page_counts[key], len(orders[key]), key),
            )
            stack.remove(invalid_id)
            valid_ids.remove(invalid_id)
        if class_id in valid_ids and token == orders[class_id][-1]:
            stack.pop()
    return {
        key: hash_path(0, repr(order)) if key in valid_ids else None
        for key, order in orders.items()
    }


def infer_templates(
    pages: StagedPages, min_pages: int = 4
) -> tuple[DataFrame, DataFrame]:
    """Infer each host's template from all of its distinct pages.

    A class must occur on at least ``min_pages`` pages, regardless of host size. All its tokens occur on each of those
    pages, so a class is never larger than a page, and no task has to hold all pages or classes of a host.

    Returns two DataFrames. The first pairs each page address with every ``class_id`` on that page. The second holds
    the valid classes and their ``members``: each token with the :class:`SlotStats` of the slot that it opens, if any.
    """
    # An occurrence vector has one entry per page of the host, so group tokens by an aggregatable hash of it instead.
    # Tokens too infrequent to form a class only count towards the novel text of their slots.
    is_frequent = col("pages") >= min_pages
    token_groups = checkpoint_dataframe(
        pages.outlines.where(~col("is_repeat"))
        .select("page_key", inline("occurrences"))
        .groupBy("token", "slot")
        .agg(
            F.count("*").alias("pages"),
            bit_xor(xxhash64("page_key", "count")).alias("vector"),
            F.sum("chars").alias("chars"),
        )
        .groupBy("slot", when(is_frequent, col("vector")).alias("class_id"))
        .agg(
            F.max("pages").alias("pages"),
            F.sum("chars").alias("chars"),
            collect_list(when(is_frequent, col("token"))).alias("tokens"),
        )
    )
    all_classes = (
        token_groups.where(col("class_id").isNotNull())
        .groupBy("class_id", "pages")
        .agg(
            flatten(collect_list("tokens")).alias("tokens"),
            bool_or(col("slot").isNull()).alias("has_markup"),
            collect_list(struct("slot", col("chars").alias("recycled"))).alias("texts"),
        )
    )
    # A class with no markup of its own is reused content, such as a quotation or an advert, rather than template.
    candidate_classes = checkpoint_dataframe(
        all_classes.where(col("has_markup")).select("class_id", "pages", "tokens")
    )
    slot_stats = (
        token_groups.where(col("class_id").isNull())
        .select("slot", col("chars").alias("novel"))
        .unionByName(
            all_classes.where(~col("has_markup")).select(inline("texts")),
            allowMissingColumns=True,
        )
        .groupBy(col("slot").alias("token"))
        .agg(*[F.sum(name).alias(name) for name in SlotStats._fields])
    )

    # All tokens of a class occur on the same pages, so one representative token is enough as the join key.
    representatives = candidate_classes.select(
        array_min("tokens").alias("token"), "class_id"
    )
    page_tokens = pages.outlines.select(
        *ADDRESS_FIELDS, "is_repeat", explode("occurrences.token").alias("token")
    )
    address = struct(*ADDRESS_FIELDS)
    page_classes = checkpoint_as_parquet(
        salted_lookup(page_tokens, representatives, ["token"], salt_by=address).drop(
            "token"
        ),
        "shown_classes",
    )

    def compute_order_hashes(
        class_rows: list[tuple], tokens: list[int]
    ) -> Iterable[tuple]:
        token_classes = {
            token: (class_id, count)
            for class_id, count, members in class_rows
            for token in members
        }
        return _hash_class_orders(tokens, token_classes).items()

    classes_to_validate = salted_lookup(
        page_classes.where(~col("is_repeat")).drop("is_repeat"),
        candidate_classes,
        ["class_id"],
        address,
    )
    agreement = (
        pages.visit(
            classes_to_validate, compute_order_hashes, CLASS_ORDER_SCHEMA, "tokens"
        )
        .groupBy("class_id", "order")
        .agg(F.count("order").alias("agreeing"))
        .groupBy("class_id")
        .agg(F.max("agreeing").alias("agreeing"))
    )
    valid_classes = (
        candidate_classes.join(agreement, "class_id")
        .where(col("agreeing") >= MIN_AGREEMENT * col("pages"))
        .select("class_id", explode("tokens").alias("token"))
        .join(slot_stats, "token", "left")
        .fillna(0)
        .groupBy("class_id")
        .agg(collect_list(array("token", *SlotStats._fields)).alias("members"))
    )
    return page_classes.drop("is_repeat"), valid_classes


def extract_main_text(pages: DataFrame, min_pages: int = 4) -> DataFrame:
    """Apply :func:`extract_article_text` to every row of ``pages`` (``page_id``, ``url``, ``html``).

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined with
    newlines. Returns one row per input row: ``page_id``, ``url``, ``text`` and ``templated``. ``templated`` is false
    if the page has no host, its host has fewer than ``min_pages`` distinct pages, or it doesn't match its host's
    template. Such pages are extracted without a template.

    Null or empty HTML yields empty text, and malformed markup is parsed on a best-effort basis. A very long page is
    held in memory by a single task and takes linear time. Duplicate pages count once towards a template. Other
    columns are ignored, and empty input returns no rows.
    """
    staged_pages = StagedPages(pages)
    page_classes, valid_classes = infer_templates(staged_pages, min_pages)

    def extract_page_text(
        class_rows: list[tuple], page_id: int, url: str, *page_fields: list
    ) -> Iterable[tuple]:
        template = {
            token: SlotStats(*stats)
            for (members,) in class_rows
            for token, *stats in members
        }
        return [(page_id, url, *extract_article_text(Page(*page_fields), template))]

    templates = salted_lookup(
        page_classes, valid_classes, ["class_id"], salt_by=struct(*ADDRESS_FIELDS)
    ).drop("class_id")
    return staged_pages.visit(
        templates, extract_page_text, PAGE_TEXT_SCHEMA, *STAGED_PAGE_SCHEMA.names
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page in the ``pages`` table."""
    texts = extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return texts.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "templated",
    )
