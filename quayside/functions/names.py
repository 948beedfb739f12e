"""Case-sensitive matching of source column names.

`Tier` and `tier` are distinct columns, but a Spark table cannot contain both names. The later one
is stored with a suffix that encodes its uppercase positions, e.g. `Tier~case1`.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

_CASE_CONFLICT_SUFFIX = "~case"


def spelling(name: str) -> str:
    """Return the original source column name, stripping any case-conflict suffix."""
    return re.sub(rf"{_CASE_CONFLICT_SUFFIX}[0-9a-f]+\Z", "", name)


def disambiguate_column_names(
    names: Iterable[str], existing_names: Iterable[str] = ()
) -> list[str]:
    """Return storage names, resolving case conflicts within `names` and with `existing_names`."""
    name_map = {spelling(name): name for name in existing_names}
    source_names = [spelling(name) for name in names]
    for name in source_names:
        if name not in name_map:
            case_mask = sum(char.isupper() << i for i, char in enumerate(name))
            has_conflict = name.lower() in map(str.lower, name_map.values())
            name_map[name] = (
                f"{name}{_CASE_CONFLICT_SUFFIX}{case_mask:x}" if has_conflict else name
            )
    return [name_map[name] for name in source_names]
