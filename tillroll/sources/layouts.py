"""The declared layout of each kind of delivered file.

Files carry Portuguese field names; tables use English ones. Every field is nullable.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillroll.functions.money import MONEY


@dataclass(frozen=True, eq=False)
class Field:
    """A column, the name it has in the files, and its type. A struct also lists its members."""

    name: str
    source_name: str
    dtype: DataType
    members: tuple[Field, ...] = ()

    @classmethod
    def struct(cls, name: str, source_name: str, *members: Field) -> Field:
        """A field that is a JSON object with declared members."""
        return cls(name, source_name, _to_struct_type(members), members)


@dataclass(frozen=True)
class Layout:
    """The fields of a record, in order.

    ``separator`` is set for CSV and None for JSON Lines. Rows that are delivered ``monthly`` are
    stored with their ``file_month``.
    """

    fields: tuple[Field, ...]
    separator: str | None = None
    monthly: bool = False

    @classmethod
    def of(cls, schema: StructType, separator: str | None = None) -> Layout:
        """The layout of files whose fields have the names and types of a schema.

        The columns get numbered working names, so that the schema may use any name at all.
        """
        plain = (re.sub("[^A-Za-z0-9]", "_", name) for name in schema.names)
        names = (
            f"column_{number}_{name}" for number, name in enumerate(plain, start=1)
        )
        return cls(tuple(map(_from_struct_field, schema, names)), separator)

    @property
    def is_csv(self) -> bool:
        return self.separator is not None

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def source_names(self) -> list[str]:
        return [field.source_name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return _to_struct_type(self.fields)

    def as_text(self) -> Layout:
        """The same layout with every field read as it is written."""
        fields = (
            Field(field.name, field.source_name, StringType()) for field in self.fields
        )
        return replace(self, fields=tuple(fields))


def _from_struct_field(declared: StructField, name: str) -> Field:
    if isinstance(declared.dataType, StructType):
        members = (
            _from_struct_field(member, member.name) for member in declared.dataType
        )
        return Field.struct(name, declared.name, *members)
    return Field(name, declared.name, declared.dataType)


def _to_struct_type(fields: tuple[Field, ...]) -> StructType:
    return StructType([StructField(field.name, field.dtype) for field in fields])


ORDERS = Layout(
    (
        Field("order_id", "ID_PEDIDO", StringType()),
        Field("product", "PRODUTO", StringType()),
        Field("unit_price", "VALOR_UNITARIO", MONEY),
        Field("quantity", "QUANTIDADE", LongType()),
        Field("created_at", "DATA_CRIACAO", TimestampNTZType()),
        Field("state", "UF", StringType()),
        Field("customer_id", "ID_CLIENTE", LongType()),
    ),
    separator=";",
    monthly=True,
)

PAYMENTS = Layout(
    (
        Field("order_id", "id_pedido", StringType()),
        Field("payment_method", "forma_pagamento", StringType()),
        Field("paid_amount", "valor_pagamento", MONEY),
        Field("approved", "status", BooleanType()),
        Field("processed_at", "data_processamento", TimestampNTZType()),
        Field.struct(
            "fraud_check",
            "avaliacao_fraude",
            Field("is_fraud", "fraude", BooleanType()),
            Field("score", "score", DoubleType()),
        ),
    ),
    monthly=True,
)

CUSTOMERS = Layout(
    (
        Field("customer_id", "id", LongType()),
        Field("name", "nome", StringType()),
        Field("birth_date", "data_nasc", DateType()),
        Field("tax_id", "cpf", StringType()),
        Field("email", "email", StringType()),
        Field("interests", "interesses", ArrayType(StringType())),
        Field("portfolio", "carteira_investimentos", MapType(StringType(), MONEY)),
    )
)

EMPLOYEES = Layout(
    (
        Field("employee_id", "id", LongType()),
        Field("name", "nome", StringType()),
        Field("role", "cargo", StringType()),
        Field("salary", "salario", MONEY),
        Field("bonus_code", "cod_bonus", StringType()),
    ),
    separator=",",
)
