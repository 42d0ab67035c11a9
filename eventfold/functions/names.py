"""Convert parameter keys to column names and validate identifiers for storage."""

import hashlib
import re
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col

from eventfold.errors import SpecError

_SAFE_NAME = re.compile(r"[A-Za-z][A-Za-z0-9_]*")


def snake_case(key: str) -> str:
    """Lowercase each ASCII capital and prefix it with `_`, so `userID` becomes `user_i_d`."""
    return "".join(f"_{char.lower()}" if "A" <= char <= "Z" else char for char in key)


def suffix_duplicate_names(names: Sequence[str]) -> list[str]:
    """Suffix every name that occurs more than once with `_0`, `_1`, ... in the given order."""
    return [
        f"{name}_{names[:index].count(name)}" if names.count(name) > 1 else name
        for index, name in enumerate(names)
    ]


def leaf_name(path: str) -> str:
    """Return the last segment of a dotted path."""
    return path.rpartition(".")[2]


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col(quoted(name))


def require_safe_name(name: str, label: str) -> None:
    """Raise `SpecError` unless the name is safe as both an identifier and a directory name."""
    if not _SAFE_NAME.fullmatch(name):
        raise SpecError(
            f"unsafe {label} {name!r}: use a letter, then letters, digits or _"
        )


def safe_table_name(text: str) -> str:
    """Sanitize text into a unique table name. Short, safe, lowercase names are left unchanged."""
    if re.fullmatch(r"[a-z][a-z0-9_]{0,99}", text) and "__" not in text:
        return text
    slug = "_".join(re.findall("[a-z0-9]+", text.lower()))[:60]
    return f"event_{slug}__{hashlib.sha256(text.encode()).hexdigest()[:16]}"


def require_distinct_names(names: Iterable[str], label: str) -> None:
    """Raise `SpecError` on duplicate names, comparing case-insensitively as Spark does."""
    duplicates = sorted(
        name for name, n in Counter(map(str.lower, names)).items() if n > 1
    )
    if duplicates:
        raise SpecError(f"clashing {label}: {', '.join(duplicates)}")
