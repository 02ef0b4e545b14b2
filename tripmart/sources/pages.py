"""Read, write and parse raw page files (``page_NNNN.json``), each one JSON array of records."""

import logging
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.measures import total
from tripmart.functions.sql import literal, alias_exprs, null_safe_isin
from tripmart.operators.joins import shuffle_join
from tripmart.operators.materialize import observe_metrics
from tripmart.schemas import DECLARED_FIELDS, STRING_FIELDS
from tripmart.session import override_conf
from tripmart.sources.files import Folder

log = logging.getLogger(__name__)

PAGE_FILES = "page_[-0-9]*.json"
_PAGE_NUMBER = "bigint(regexp_extract({}, 'page_(-?[0-9]+)[^/]*$'))"

# Maps the Hadoop URI schemes that Arrow supports to the prefix that Arrow expects.
_ARROW_SCHEMES = {"file": "", "hdfs": "hdfs:", "s3": "s3:", "s3a": "s3:", "gs": "gs:"}

_MAX_CONCURRENT_RENAMES = 16

# Each Python worker holds several copies of a batch, so lower Spark's 64 MB default limit.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": 2 << 20}

_PAGE_END_MARKER = "end of page 5f0c1d7e"

# Spark parses unquoted JSON numbers as doubles, which would turn 12.50 into 12.5. If a page has
# such a value outside its GeoJSON, all its numbers are quoted and prefixed with this marker.
_NUMBER_MARKER = "bare number 5f0c1d7e "
_LOSSY_VALUE_PATTERN = r'"\s*+:(?<!"coordinates":)\s*+(-0|-?\d++[.eE]|\[)'
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])"
)


@dataclass(frozen=True)
class PageWriteResult:
    pages: int
    records: int


def page_name(page_no: int) -> str:
    return f"page_{page_no:04d}.json"


def write_pages(df: DataFrame, folder: str) -> PageWriteResult:
    """Write page files, overwriting only those with the same page number.

    Each input row is a chunk of a page, with its record count in ``records``. A file is the
    concatenated ``text`` of one ``page_no`` in ``position`` order. All chunks of a page must be
    in the same partition.
    """
    target = Folder(df.sparkSession, folder)
    target.create()
    df, observation = observe_metrics(
        df, pages="count_if(position = 1)", records=total("records")
    )
    sorted_df = df.sortWithinPartitions("page_no", "position").select("page_no", "text")

    if uri := _arrow_uri(target):
        written_df = sorted_df.mapInArrow(partial(_write_in_task, uri), "page_no long")
        with override_conf(df.sparkSession, _SMALL_ARROW_BATCH_CONF):
            written_df.write.save(format="noop", mode="append")
    else:
        _write_and_rename(sorted_df, target)
    return PageWriteResult(**observation.get)


def _arrow_uri(folder: Folder) -> str | None:
    """Return the Arrow URI of an existing folder, or None if it is unsupported or inaccessible."""
    scheme, _, location = folder.uri.partition(":")
    if scheme not in _ARROW_SCHEMES:
        return None
    uri = _ARROW_SCHEMES[scheme] + location
    try:
        filesystem, path = fs.FileSystem.from_uri(uri)
        return (
            uri
            if filesystem.get_file_info(path).type == fs.FileType.Directory
            else None
        )
    except (OSError, pa.ArrowException) as error:
        log.info("using Hadoop for %s, which Arrow cannot reach: %s", uri, error)
        return None


def _write_in_task(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write pages from the task, as Spark cannot name its output files. Retries are idempotent."""
    filesystem, folder = fs.FileSystem.from_uri(uri)
    chunks = (chunk for batch in batches for chunk in _concat_by_page(batch))
    for page_no, page_chunks in groupby(chunks, key=itemgetter(0)):
        temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as stream:
            for _, text in page_chunks:
                stream.write(text.as_buffer())
        filesystem.move(temp_path, f"{folder}/{page_name(page_no)}")
        yield pa.record_batch({"page_no": [page_no]})


def _concat_by_page(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.StringScalar]]:
    page_runs = pc.run_end_encode(batch["page_no"])
    texts = batch["text"]
    grouped = pa.ListArray.from_arrays([0, *page_runs.run_ends.to_pylist()], texts)
    return zip(
        page_runs.values.to_pylist(), pc.binary_join(grouped, pa.scalar("", texts.type))
    )


def _write_and_rename(sorted_df: DataFrame, target: Folder) -> None:
    """Write with Spark and rename the part files. A slower fallback for Hadoop-only folders."""

    def rename_part_file(partition_dir: str) -> None:
        (part_file,) = target.names(f"{temp_dir}/{partition_dir}/part-*")
        page_no = int(partition_dir.removeprefix("page_no="))
        target.move(
            f"{temp_dir}/{partition_dir}/{part_file}", page_name(page_no), replace=True
        )

    with target.workspace() as temp_dir, ThreadPoolExecutor(
        _MAX_CONCURRENT_RENAMES
    ) as pool:
        sorted_df.write.partitionBy("page_no").text(target / temp_dir)
        list(pool.map(rename_part_file, target.names(f"{temp_dir}/page_no=*")))


def unpack_archive(archive_df: DataFrame, folder: str) -> None:
    """Restore archived pages (``page_no``, ``body``) as files, including malformed ones."""
    chunks_df = archive_df.selectExpr(
        "page_no", "1 AS position", "body AS text", "0 AS records"
    )
    log.info("restored %d pages in %s", write_pages(chunks_df, folder).pages, folder)


class PageFiles:
    """A folder's page files, listed once. Raises ``FileNotFoundError`` if the folder is missing.

    Page numbers and modification times come from the listing, so filters on them prune files.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        if not Folder(spark, folder).exists():
            raise FileNotFoundError(f"no folder of pages at {folder}")
        self._files = spark.read.load(
            folder, "binaryFile", pathGlobFilter=PAGE_FILES
        ).select(
            *alias_exprs(
                page_no=_PAGE_NUMBER.format("_metadata.file_name"),
                modified="unix_millis(_metadata.file_modification_time)",
                bytes="_metadata.file_size",
                body="string(content)",
            )
        )
        # Spark lists zero-byte files, but its readers skip them.
        jvm = spark.sparkContext._jvm
        paths = self._files._jdf.inputFiles()
        paths_ds = spark._jsparkSession.createDataset(
            jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(paths),
            jvm.org.apache.spark.sql.Encoders.STRING(),
        )
        listed_df = DataFrame(paths_ds, spark).select(
            *alias_exprs(page_no=_PAGE_NUMBER.format("value"))
        )
        self._blank = shuffle_join(listed_df, self._files, ["page_no"], "left_anti")
        self.count = len(paths)

    def stamps(self) -> DataFrame:
        """Return each ``page_no`` with its ``modified`` time and ``bytes`` (both 0 if empty)."""
        return self._files.drop("body").union(
            self._blank.selectExpr("page_no", "0L", "0L")
        )

    def read(self, since_ms: int = 0) -> DataFrame:
        """Read ``page_no`` and ``body`` of files modified since ``since_ms``, plus empty files."""
        recent_df = self._files.filter(f"modified >= {since_ms}").select(
            "page_no", "body"
        )
        return recent_df.union(self._blank.selectExpr("page_no", "''"))


def read_page_files(
    spark: SparkSession, folder: str, required: bool = True
) -> DataFrame:
    """Return one row of ``page_no`` and ``body`` per page file.

    Raises ``FileNotFoundError`` if the folder is missing, or has no pages and ``required`` is set.
    """
    files = PageFiles(spark, folder)
    if required and not files.count:
        raise FileNotFoundError(f"no page files in {folder}")
    return files.read()


def split_pages(pages: DataFrame) -> DataFrame:
    """Explode ``body`` into ``readable``, ``position`` (1-based) and ``record`` (JSON text).

    A page is readable if its whole body is one JSON array of objects. A page without records,
    readable or not, yields one row with a null position and record. Field parsing is deferred,
    because parsing a full page at once would take several hundred megabytes of heap.
    """
    replacement = literal(f'$1"{_NUMBER_MARKER}$2"')
    quoted_body = (
        f"regexp_replace(body, {literal(_NEXT_NUMBER_PATTERN)}, {replacement})"
    )
    body = f"if(body RLIKE {literal(_LOSSY_VALUE_PATTERN)}, {quoted_body}, body)"
    # from_json ignores trailing text, so wrap the body in an outer array with an end marker. The
    # marker is only parsed at the expected index if the body is exactly one array.
    wrapped_body = f"""concat('[', {body}, ',["{_PAGE_END_MARKER}"]]')"""
    strict_options = (
        "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
    )
    parsed = f"from_json({wrapped_body}, 'array<array<string>>', {strict_options})"
    # A string starting with a brace would be mistaken for an object, so revalidate those pages.
    has_brace_string = r"""contains(body, '"{') OR contains(body, r'"\u007')"""
    is_readable = f"""size(parts) = 2 AND parts[1] = array({literal(_PAGE_END_MARKER)})
        AND forall(parts[0], entry -> startswith(entry, '{{'))
        AND (NOT ({has_brace_string}) OR from_json(body, 'array<struct<_: string>>') IS NOT NULL)"""
    # An unreadable page yields one null record.
    records = f"transform(array({parsed}), parts -> if({is_readable}, parts[0], array(NULL)))[0]"
    other_cols = [name for name in pages.columns if name != "body"]
    return pages.selectExpr(
        *other_cols, f"posexplode_outer({records}) AS (pos, record)"
    ).selectExpr(
        *other_cols,
        "pos IS NULL OR record IS NOT NULL AS readable",
        "if(record IS NULL, NULL, pos + 1) AS position",
        "record",
    )


def with_fields(split: DataFrame, *field_names: str) -> DataFrame:
    """Replace ``record`` with the given fields as string columns, skipping all other fields."""
    schema = ", ".join(f"{name} string" for name in field_names)
    parsed_df = split.selectExpr(
        "* EXCEPT (record)", f"from_json(record, '{schema}') AS fields"
    )
    field_exprs = (
        f"{_strip_number_markers(f'fields.{name}')} AS {name}" for name in field_names
    )
    return parsed_df.selectExpr("* EXCEPT (fields)", *field_exprs)


def with_entries(split: DataFrame) -> DataFrame:
    """Parse each record from ``split_pages`` into a string-to-string map column, ``entries``."""
    parsed = "from_json(record, 'map<string,string>')"
    restored = (
        f"transform_values({parsed}, (key, value) -> {_strip_number_markers('value')})"
    )
    entries = (
        f"if(contains(record, '{_NUMBER_MARKER}'), {restored}, {parsed}) AS entries"
    )
    return split.filter("record IS NOT NULL").selectExpr("page_no", "position", entries)


def _strip_number_markers(value: str) -> str:
    return f"""regexp_replace({value}, '"?{_NUMBER_MARKER}([^"]*)"?', '$1')"""


def raw_records(split: DataFrame) -> DataFrame:
    """Flatten records from ``split_pages`` into string columns and a map of undeclared fields."""
    undeclared = f"map_filter(entries, (key, value) -> NOT {null_safe_isin('key', DECLARED_FIELDS)})"
    return with_entries(split).selectExpr(
        "page_no",
        "position",
        *(f"entries['{name}'] AS {name}" for name in STRING_FIELDS),
        f"{undeclared} AS extra_fields",
    )
