"""Record framing: cut each landed XML file into ``<data>`` records.

Every file is framed on its own with array functions, so framing is a narrow
transformation: no shuffle, and a file never sticks to another one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DECLARATION = r"(?s)<\?xml.*?\?>"
RECORD_START = "(?=<data>)"
DEFAULT_SKIP_PREFIX = "<?xml"


def _not_blank(piece: Column) -> Column:
    return piece.rlike(r"\S")


def strip_declarations(content: Column) -> Column:
    """Delete every XML declaration, from ``<?xml`` to the next ``?>``."""
    return F.regexp_replace(content, DECLARATION, "")


def cut_records(text: Column) -> Column:
    """Cut ``text`` immediately before every literal ``<data>``, dropping blank pieces.

    Pieces are kept untrimmed.  Text before the first ``<data>`` is a piece of
    its own, and a record opened by another tag (``<data version="2">``) stays
    inside the preceding piece.
    """
    return F.filter(F.split(text, RECORD_START), _not_blank)


def record_fragments(files: DataFrame, content_col: str = "content") -> DataFrame:
    """Add ``fragments``: the declaration-free text of each file cut into non-blank records."""
    return files.withColumn("fragments", cut_records(strip_declarations(F.col(content_col))))


def split_records(files: DataFrame, content_col: str = "content") -> DataFrame:
    """One row per framed record: the file's columns (minus content) plus ``position, record``.

    ``position`` is the 0-based index of the record among the kept pieces of its file.
    """
    keep = [c for c in files.columns if c != content_col]
    return files.select(
        *keep,
        F.posexplode(cut_records(strip_declarations(F.col(content_col)))).alias("position", "record"),
    )


def file_lines(content: Column) -> Column:
    """The lines of a file split at line feeds; a trailing line feed ends the last line."""
    ended = F.when(content.endswith("\n"), F.left(content, F.length(content) - 1)).otherwise(content)
    return F.split(ended, "\n", -1)


def _kept(lines: Column, prefix: str) -> Column:
    return F.filter(lines, lambda line: ~line.startswith(prefix))


def skip_prefix_lines(
    files: DataFrame, prefix: str = DEFAULT_SKIP_PREFIX, content_col: str = "content"
) -> DataFrame:
    """One row per line that does not start with ``prefix``: ``line_no, line``.

    ``line_no`` counts all lines of the file from 0.  The comparison is exact and
    untrimmed, so an indented declaration is kept, and a line holding both a
    declaration and a record is dropped whole.
    """
    keep = [c for c in files.columns if c != content_col]
    lines = files.select(*keep, F.posexplode(file_lines(F.col(content_col))).alias("line_no", "line"))
    return lines.filter(~F.col("line").startswith(prefix))


def collect_lines(
    files: DataFrame, prefix: str = DEFAULT_SKIP_PREFIX, content_col: str = "content"
) -> DataFrame:
    """One row per file with at least one kept line: ``lines``, the kept lines in order."""
    keep = [c for c in files.columns if c != content_col]
    out = files.select(*keep, _kept(file_lines(F.col(content_col)), prefix).alias("lines"))
    return out.filter(F.size("lines") > 0)


def grouped_lines(files: Column, prefix: str = DEFAULT_SKIP_PREFIX) -> Column:
    """The lines of ``skip_prefix_lines`` from an array of files, ordered by ``source_file``, then line number."""
    def numbered(file: Column) -> Column:
        return F.transform(file_lines(file["content"]), lambda line, n: F.struct(file["source_file"].alias("source_file"), n.alias("line_no"), line.alias("line")))

    lines = F.filter(F.flatten(F.transform(files, numbered)), lambda item: ~item["line"].startswith(prefix))
    return F.transform(F.array_sort(lines), lambda item: item["line"])


def concat_lines(
    files: DataFrame, prefix: str = DEFAULT_SKIP_PREFIX, content_col: str = "content"
) -> DataFrame:
    """One row per file: ``text``, the kept lines joined by single spaces ('' when none)."""
    keep = [c for c in files.columns if c != content_col]
    return files.select(
        *keep, F.array_join(_kept(file_lines(F.col(content_col)), prefix), " ").alias("text")
    )


def lines_to_records(lines_df: DataFrame, lines_col: str = "lines") -> DataFrame:
    """Turn a list of kept lines into its list of records: joined by spaces, then cut.

    A record that shared its line with a declaration was dropped with that line,
    and line breaks inside records become spaces.
    """
    keep = [c for c in lines_df.columns if c != lines_col]
    return lines_df.select(*keep, cut_records(F.array_join(F.col(lines_col), " ")).alias("records"))
