"""Column expressions over file paths: labels, file names, hidden files, globs."""

from __future__ import annotations

import fnmatch

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whole path must be: at least one character, a slash, three digits (the
# class), an underscore, four digits and ".jpg" in lower case, nothing after.
# (?s) lets the leading ".+" span line breaks; \z allows no trailing newline.
LABEL_PATTERN = r"(?s)^.+/(\d{3})_\d{4}\.jpg\z"

# Classes of the network's last layer.
FIRST_CLASS = 1
LAST_CLASS = 257


def label_from_path(path: Column, on_error: str = "raise") -> Column:
    """Class number parsed from ``.../CCC_dddd.jpg``.

    ``on_error``: ``"raise"`` fails the query naming the path, ``"null"``
    gives null for a path that does not match. The class range is not checked.
    """
    matches = path.rlike(LABEL_PATTERN)
    label = F.regexp_extract(path, LABEL_PATTERN, 1).try_cast("int")
    if on_error == "null":
        return F.when(matches, label)
    if on_error == "raise":
        return F.when(matches, label).otherwise(
            F.raise_error(F.concat(F.lit("Could not parse label from path: "), path))
        ).cast("int")
    raise ValueError(f"on_error must be 'raise' or 'null', not {on_error!r}")


def label_in_range(label: Column, class_num: int = LAST_CLASS) -> Column:
    return label.between(FIRST_CLASS, class_num)


def file_name(path: Column) -> Column:
    """The part of the path after the last slash."""
    return F.regexp_extract(path, r"(?s)([^/]*)\z", 1)


def is_hidden(path: Column) -> Column:
    """Hidden files, as Hadoop file listings skip them: names starting '_' or '.'."""
    name = file_name(path)
    return name.startswith("_") | name.startswith(".")


def glob_regex(glob: str) -> str:
    """A Java regex for a shell-style file-name glob, case-sensitive."""
    rx = fnmatch.translate(glob)
    # fnmatch gives a Python pattern like '(?s:...)\\Z'; Java spells the end \z.
    return "^" + rx.replace(r"\Z", r"\z")


def matches_glob(path: Column, glob: str | None) -> Column:
    if glob is None:
        return F.lit(True)
    return file_name(path).rlike(glob_regex(glob))
