"""Folding of request paths into their first directory.

A path such as ``/static/img/a.png`` names a file below the first directory
``/static``; reports keep ``/static/*`` instead, which bounds the number of
distinct paths an unbounded set of files would otherwise create.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _parts(path: Column | str) -> tuple[Column, Column, Column]:
    """The path, the name between its first two slashes, and what follows the second."""
    p = F.col(path) if isinstance(path, str) else path
    name = F.split_part(p, F.lit("/"), F.lit(2))
    return p, name, F.substr(p, F.length(name) + 3)


def is_nested_file(path: Column | str) -> Column:
    """True when a dot follows the second slash of a path that starts with one."""
    p, _, rest = _parts(path)
    return p.startswith("/") & F.contains(rest, F.lit("."))


def normalize_path(path: Column | str) -> Column:
    """``/<name>/*`` for a file below the directory ``/<name>``; other paths, and those that end with a dot, as they are."""
    p, name, _ = _parts(path)
    return F.when(is_nested_file(p) & ~p.endswith("."), F.concat(F.lit("/"), name, F.lit("/*"))).otherwise(p)


# Reference SQL (DuckDB): each distinct stored path with its folded form.
PATH_FOLDING_SQL = """
SELECT script_name,
       CASE WHEN starts_with(script_name, '/') AND NOT ends_with(script_name, '.')
                 AND contains(substr(script_name, length(split_part(script_name, '/', 2)) + 3), '.')
            THEN '/' || split_part(script_name, '/', 2) || '/*'
            ELSE script_name END AS folded
FROM (SELECT DISTINCT script_name FROM request_rows)
"""
