"""Sources of uploaded files, backed by a folder or by a table with a binary content column.

An inbox lists its files and reads their text as record-aligned chunks distributed across the cluster.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from oreflow.functions.csv import CsvFormat, strip_bom
from oreflow.functions.sql import literal
from oreflow.operators.csv_reading import (
    CHUNK_KEYS,
    FILE_COLUMNS,
    FILE_WINDOW,
    ORDERED_FILE_WINDOW,
    UNCLOSED_QUOTE_ERROR,
    VERSION_KEYS,
    Chunks,
)
from oreflow.operators.frames import aggregate, checkpoint, union_all
from oreflow.operators.lookup import join_lookup, sort_merge_join
from oreflow.operators.upload_queue import Scope, filter_csv_files, discover_files
from oreflow.sources.folder_tasks import FILE_CHANGED_ERROR, FILE_OPEN_ERROR, md5_digest
from oreflow.sources.folders import split_into_byte_ranges, list_folder, read_ranges

CHUNK_BYTES = 2**20
TASK_BYTES = 64 * 2**20
# Estimated cost of opening a file in an object store, as the number of bytes that could be cleaned in the same time.
OPEN_COST_BYTES = 64 * 2**10
# Part size for hashing files in a folder. Changing it would make every large file appear as a new version.
DIGEST_PART_BYTES = 8 * 2**20
# Sentinel etag for a file that could not be hashed.
UNREAD = "unread"

# Matches ledger events for attempts that read the file's content, whether or not it then loaded successfully.
CONTENT_WAS_READ = f"(startswith(error_message, {literal(FILE_OPEN_ERROR)}) OR error_message = {literal(FILE_CHANGED_ERROR)}) IS NOT TRUE"


class Inbox(ABC):
    """Base class for stores of uploaded files. Subclass it to add a source for the upload job."""

    @abstractmethod
    def files(self) -> DataFrame:
        """List each file's ``source_key``, ``etag``, ``source_size`` and ``source_last_modified``."""

    def versions(self, scope: Scope, ledger: DataFrame) -> DataFrame:
        """Return the file versions in scope, using ``discover_files``. Subclasses may reuse etags from ``ledger``."""
        return discover_files(self.files(), scope)

    @abstractmethod
    def chunks(
        self, csv: CsvFormat = CsvFormat(), files: DataFrame | None = None
    ) -> Chunks:
        """Read ``files``, a subset of the listing, as text chunks. Defaults to all CSV files."""


class TableInbox(Inbox):
    """An inbox backed by a table with one row per file version: the listing columns plus binary ``content``.

    Set ``may_repeat`` to deduplicate versions. This runs after filtering, so only the requested files are shuffled.
    """

    def __init__(
        self,
        objects: DataFrame,
        chunk_bytes: int = CHUNK_BYTES,
        may_repeat: bool = False,
    ) -> None:
        self._objects = _unquote_etags(objects)
        self._chunk_bytes = chunk_bytes
        self._may_repeat = may_repeat

    def files(self) -> DataFrame:
        files = self._objects.select(*FILE_COLUMNS)
        return files.dropDuplicates(VERSION_KEYS) if self._may_repeat else files

    def chunks(
        self, csv: CsvFormat = CsvFormat(), files: DataFrame | None = None
    ) -> Chunks:
        objects = (
            filter_csv_files(self._objects)
            if files is None
            else self._objects_of(files)
        )
        if self._may_repeat:
            objects = checkpoint(objects.dropDuplicates(VERSION_KEYS))
        is_large = f"source_size > {self._chunk_bytes}"

        small_files = objects.filter(f"NOT {is_large} OR source_size IS NULL")
        parallelism = objects.sparkSession.sparkContext.defaultParallelism
        if (
            objects if self._may_repeat else self._objects
        ).rdd.getNumPartitions() < parallelism:
            small_files = small_files.repartition(parallelism, *VERSION_KEYS)
        whole_file_chunks = self._texts(small_files, csv).selectExpr(
            "*", "0 AS chunk_no", "true AS has_header"
        )

        large_files = (objects if files is None else files).filter(is_large)
        if large_files.isEmpty():
            return Chunks(csv, whole_file_chunks)
        return Chunks(
            csv,
            whole_file_chunks,
            _repartition_chunks(self._cut(objects.filter(is_large), csv), large_files),
        )

    def _cut(self, objects: DataFrame, csv: CsvFormat) -> DataFrame:
        """Split large files at record boundaries. The task that reads a large file does no further processing."""
        line_count = r"(octet_length(text) - octet_length(replace(text, '\n')))"
        records_per_chunk = f"int({line_count} * least({self._chunk_bytes} / (octet_length(text) + 1), 1)) + 1"
        explode_expr = f"posexplode(coalesce({csv.cut('text', records_per_chunk)}, array(NULL))) AS (chunk_no, text)"
        chunks = self._texts(objects, csv).selectExpr(
            *FILE_COLUMNS, "error", explode_expr
        )
        return chunks.selectExpr("*", "chunk_no = 0 AS has_header")

    def _objects_of(self, files: DataFrame) -> DataFrame:
        """Return the rows matching ``files``, pushing key and time bounds down to the scan for data skipping."""
        candidates = self._objects
        bounds_exprs = (
            f"IF(every({column} IS NOT NULL), array(min({column}), max({column})), NULL) AS {column}"
            for column in ("source_key", "source_last_modified")
        )
        (bounds_by_column,) = files.selectExpr(*bounds_exprs).toArrow().to_pylist()
        for column, bounds in bounds_by_column.items():
            if bounds:
                candidates = candidates.filter(
                    f"{column} >= {literal(bounds[0])} AND {column} <= {literal(bounds[1])}"
                )
        return join_lookup(
            candidates, files.select(*VERSION_KEYS), VERSION_KEYS, "left_semi"
        )

    @staticmethod
    def _texts(objects: DataFrame, csv: CsvFormat) -> DataFrame:
        decoded = objects.withColumn("text", csv.decode("content"))
        return decoded.selectExpr(
            *FILE_COLUMNS, f"{strip_bom('text')} AS text", "string(NULL) AS error"
        )


class FolderInbox(Inbox):
    """An inbox backed by a folder accessible to all executors. Large files are read in byte ranges, with no size limit.

    UTF-16 and UTF-32 files are the exception: they are not splittable and are read whole.

    The etag is a content hash, so rewriting identical bytes does not create a new version. A file is not rehashed if
    its size and modification time match the ledger or this instance's previous listing. Set ``verify`` to always
    rehash, for stores that preserve old modification times.

    File systems list each folder sequentially. If that is too slow, pass the object store's inventory as ``listing``:
    either a DataFrame with the columns of ``files`` or the path to one in Parquet, which is reread on each run.
    Versions are then identified by the store's own etags.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        chunk_bytes: int = 4 * CHUNK_BYTES,
        listing: DataFrame | str | None = None,
        verify: bool = False,
    ) -> None:
        self._spark = spark
        self._root = root
        self._listing = listing
        self._chunk_bytes = chunk_bytes
        self._verify = verify
        self._last_versions: list[DataFrame] = []

    def files(self) -> DataFrame:
        if self._listing is None:
            return list_folder(self._spark, self._root)
        listing = (
            self._spark.read.parquet(self._listing)
            if isinstance(self._listing, str)
            else self._listing
        )
        return _unquote_etags(listing).select(*FILE_COLUMNS)

    def versions(self, scope: Scope, ledger: DataFrame) -> DataFrame:
        discovered = super().versions(scope, ledger)
        if self._listing is not None:
            return discovered
        join_keys = ["source_key", "source_size", "source_last_modified"]
        history = (
            ledger.limit(0)
            if self._verify
            else union_all([ledger.filter(CONTENT_WAS_READ), *self._last_versions])
        )
        known_etags = aggregate(
            history, join_keys, "max(struct(processed_at, etag)).etag AS etag"
        )
        joined = checkpoint(
            sort_merge_join(discovered.drop("etag"), known_etags, join_keys)
        )
        hashed = self._with_digests(joined.filter("etag IS NULL").drop("etag"))
        versions = checkpoint(
            joined.filter("etag IS NOT NULL")
            .unionByName(hashed)
            .select(*discovered.columns)
        )
        self._last_versions = [versions.filter(f"etag != {literal(UNREAD)}")]
        return versions

    def chunks(
        self, csv: CsvFormat = CsvFormat(), files: DataFrame | None = None
    ) -> Chunks:
        files = (filter_csv_files(self.files()) if files is None else files).select(
            *FILE_COLUMNS
        )
        is_large = (
            f"source_size > {self._chunk_bytes}" if csv.has_byte_lines else "false"
        )
        small_files = files.filter(f"NOT {is_large}")
        large_files = files.filter(is_large)

        full_ranges = small_files.selectExpr(
            "*", "0 AS chunk_no", "0L AS first_byte", "source_size AS end_byte"
        )
        whole_file_chunks = self._texts(
            _repartition_chunks(full_ranges, small_files), csv
        ).selectExpr("*", "true AS has_header")
        if large_files.isEmpty():
            return Chunks(csv, whole_file_chunks)
        ranges = _repartition_chunks(
            split_into_byte_ranges(large_files, self._chunk_bytes), large_files
        )
        return Chunks(
            csv, whole_file_chunks, _align_to_records(self._texts(ranges, csv), csv)
        )

    def _with_digests(self, files: DataFrame) -> DataFrame:
        """Add an S3-style ``etag``: the content MD5 or, if multipart, the MD5 of the part MD5s plus the part count."""
        parts = read_ranges(
            _repartition_chunks(
                split_into_byte_ranges(files, DIGEST_PART_BYTES), files
            ),
            self._root,
            md5_digest,
        )
        digests_expr = "array_join(sort_array(collect_list(struct(chunk_no, lower(hex(content)) AS digest))).digest, '')"
        etag_expr = f"""CASE
            WHEN count(error) > 0 THEN {literal(UNREAD)}
            WHEN count(*) = 1 THEN {digests_expr}
            ELSE concat(md5(unhex({digests_expr})), '-', string(count(*)))
        END"""
        return aggregate(parts, files.columns, f"{etag_expr} AS etag")

    def _texts(self, ranges: DataFrame, csv: CsvFormat) -> DataFrame:
        blocks = read_ranges(ranges, self._root).withColumn(
            "text", csv.decode("content")
        )
        text_expr = f"IF(chunk_no = 0, {strip_bom('text')}, text) AS text"
        error_expr = f"coalesce(error, IF(etag = {literal(UNREAD)}, {literal(FILE_OPEN_ERROR)}, NULL)) AS error"
        return blocks.selectExpr(*FILE_COLUMNS, "chunk_no", text_expr, error_expr)


def as_inbox(spark: SparkSession, inbox: Inbox | str) -> Inbox:
    """Return an ``Inbox`` unchanged, or wrap a folder path in a ``FolderInbox``."""
    return inbox if isinstance(inbox, Inbox) else FolderInbox(spark, str(inbox))


def _unquote_etags(listing: DataFrame) -> DataFrame:
    """Strip the double quotes that object stores put around etags."""
    return listing.selectExpr("* EXCEPT (etag)", "btrim(etag, '\"') AS etag")


def _repartition_chunks(chunks: DataFrame, files: DataFrame) -> DataFrame:
    """Repartition each file's chunks round-robin, scaling the partition count with the total size of ``files``."""
    total_bytes = files.selectExpr(
        f"coalesce(sum(source_size + {OPEN_COST_BYTES}), 0)"
    ).first()[0]
    num_partitions = max(
        files.sparkSession.sparkContext.defaultParallelism, total_bytes // TASK_BYTES
    )
    return chunks.repartitionById(
        num_partitions,
        expr(f"int(pmod(bigint(hash(source_key)) + chunk_no, {num_partitions}))"),
    )


def _align_to_records(blocks: DataFrame, csv: CsvFormat) -> DataFrame:
    """Convert line-aligned blocks into record-aligned chunks.

    If a block starts inside a quoted field, its head (the rest of that record) moves to the block where the record
    began. A file that ends inside quotes is marked unreadable and no heads are moved, so an unclosed quote cannot
    concentrate the file's text in one task.
    """
    blocks = checkpoint(blocks)
    head_expr = "struct(owner AS target, left(text, head_length) AS piece)"
    tail_expr = "struct(chunk_no AS target, substring(text, head_length + 1) AS piece)"
    fragments = join_lookup(
        blocks, _find_record_boundaries(blocks, csv), CHUNK_KEYS
    ).selectExpr(
        *FILE_COLUMNS,
        "chunk_no AS block_no",
        "starts_file",
        f"coalesce(file_error, IF(unclosed, {literal(UNCLOSED_QUOTE_ERROR)}, NULL)) AS error",
        f"inline(IF(head_length > 0 AND NOT unclosed, array({head_expr}, {tail_expr}), array({tail_expr})))",
    )
    concat_expr = (
        "array_join(sort_array(collect_list(struct(block_no, piece))).piece, '')"
    )
    return aggregate(
        fragments,
        [*FILE_COLUMNS, "target AS chunk_no"],
        f"IF(count(piece) = count(*), {concat_expr}, NULL) AS text",
        "max(error) AS error",
        "bool_or(starts_file) AS has_header",
    )


def _find_record_boundaries(blocks: DataFrame, csv: CsvFormat) -> DataFrame:
    """Compute each block's ``head_length``, the ``owner`` block of its head, and its ``starts_file`` flag.

    Also adds two file-level columns: ``unclosed`` (the file ends inside quotes) and ``file_error`` (any read error).

    Each block is scanned twice, assuming it starts first outside and then inside quotes. This shows whether the block
    preserves, toggles or resets the quote state. Its actual start state is derived from the preceding blocks' results.
    """
    quote_prefixed_text = """concat('"', text)"""
    transitions = blocks.selectExpr(
        *CHUNK_KEYS, "error", "coalesce(text, '') AS text"
    ).selectExpr(
        *CHUNK_KEYS,
        "error",
        f"int({csv.ends_inside_quotes('text')}) AS from_outside",
        f"int({csv.ends_inside_quotes(quote_prefixed_text)}) AS from_inside",
        f"{csv.first_record_length(quote_prefixed_text)} - 1 AS possible_head",
        "length(text) AS block_length",
        f"{csv.is_blank('text')} AS is_blank",
    )
    # The state is 0 outside quotes and 1 inside; files start at 0. A block's start state is the end state of the last
    # resetting block (one whose end state is independent of its start state), inverted for each toggling block since.
    over_preceding = (
        f"OVER ({ORDERED_FILE_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    with_flips = transitions.selectExpr(
        "*",
        f"coalesce(sum(int(from_outside > from_inside)) {over_preceding}, 0) AS flips",
    )
    last_reset_expr = f"last(IF(from_outside = from_inside, from_outside - flips, NULL), true) {over_preceding}"
    with_start_state = with_flips.selectExpr(
        "*", f"int(pmod(coalesce({last_reset_expr}, 0) + flips, 2)) AS state"
    )
    with_head_length = with_start_state.selectExpr(
        "*", "state * possible_head AS head_length"
    )
    # A head belongs to the nearest preceding block in which a record starts, i.e. one that is longer than its own head.
    return with_head_length.selectExpr(
        *CHUNK_KEYS,
        "head_length",
        f"max(IF(head_length < block_length, chunk_no, NULL)) {over_preceding} AS owner",
        f"NOT is_blank AND coalesce(min(is_blank) {over_preceding}, true) AS starts_file",
        f"max_by(IF(state = 0, from_outside, from_inside), chunk_no) OVER ({FILE_WINDOW}) = 1 AS unclosed",
        f"max(error) OVER ({FILE_WINDOW}) AS file_error",
    )
