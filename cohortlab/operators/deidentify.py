"""Replace ids and shift dates by a secret key, so that tables can be shared and still joined.

An id is replaced by a keyed permutation of the 64-bit numbers (a Feistel network whose
rounds are digests of the key and one half of the id): different ids stay different
without any table of replacements, and without the key neither direction can be computed.
Dates move by a number of days that depends on the person.  Everything is a column
expression, so a release costs one pass over each table.
"""

from __future__ import annotations

import hashlib
import hmac

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROUNDS = 8
_LOW = 0xFFFFFFFF


def _digest(key: str, purpose: str, number: Column) -> Column:
    """60 bits that depend on the key, the purpose and the number."""
    own = hmac.new(key.encode(), purpose.encode(), hashlib.sha256).hexdigest()
    return F.conv(F.substring(F.sha2(F.concat(F.lit(own), F.hex(number)), 256), 1, 15), 16, 10).cast("long")


def replaced_id(key: str, kind: str, id_: Column) -> Column:
    """The number that stands for `id_` among ids of its kind; NULL stays NULL."""
    left, right = F.shiftrightunsigned(id_, 32), id_.bitwiseAND(F.lit(_LOW))
    for i in range(_ROUNDS):
        left, right = right, left.bitwiseXOR(_digest(key, f"{kind}-{i}", right).bitwiseAND(F.lit(_LOW)))
    return F.shiftleft(left, 32).bitwiseOR(right)


def shifted_days(key: str, person: Column) -> Column:
    """By how many days a person's times are moved back: 1 to 365."""
    return (_digest(key, "days", person) % 365 + 1).cast("int")


#: What stands for each id column in released tables, and the kind of id that it holds.
_REPLACED = {"person_id": "patient", "encounter": "stay", "visit_occurrence_id": "visit"}


def released(rows: DataFrame, key: str, left_out: tuple[str, ...] = ()) -> DataFrame:
    """`rows` without real ids and dates.

    person_id, encounter and visit_occurrence_id become patient, stay and visit, alike in all
    tables.  The row id, if the first column is one, is replaced under its name.  All times move
    back by the person's days; the columns `left_out` go, and all others are copied.
    """
    days = -shifted_days(key, F.col("person_id"))
    columns = []
    for i, (name, kind) in enumerate(rows.dtypes):
        if name in left_out:
            continue
        if name in _REPLACED:
            columns.append(replaced_id(key, _REPLACED[name], F.col(name)).alias(_REPLACED[name]))
        elif i == 0 and name.endswith("_id"):
            columns.append(replaced_id(key, name, F.col(name)).alias(name))
        elif kind.startswith("timestamp"):
            columns.append(F.timestamp_add("DAY", days, F.col(name)).alias(name))
        else:
            columns.append(F.col(name))
    return rows.select(*columns)
