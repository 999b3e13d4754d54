"""Table contracts of the rental source tables.

A contract names each column with its Spark type, whether bronze requires it
(a NULL drops the row) and its declared maximum length. Keys are not
required: they are audited instead (``operators.quality``). The declared
lengths and required flags below are the source schema's, stated together:

* 45 characters: person_name, address, phone, sex, state_name, city_name,
  category_name, description (category), unit_type, landmark, title (log);
  11: tax_id; 2: state_code; 8: postal_code; 10: street_number.
* Required: person_name, tax_id, birth_date, address, phone, sex;
  state_name, state_code; city_name and the city's state_id;
  postal_code, street_number; every lease column but lease_id;
  title, description and logged_at of the log.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import TYPE_CHECKING

from pyspark.sql.types import (
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

if TYPE_CHECKING:
    from pyspark.sql import DataFrame

BIGINT = LongType()
STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    dtype: DataType
    required: bool = False
    length: int | None = None
    optional: bool = False  # may be absent from a source without drift


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent_table: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    key: str
    columns: tuple[ColumnSpec, ...]
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required]

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name!r}")

    @property
    def schema(self) -> StructType:
        return StructType([StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def string_schema(self) -> StructType:
        """Every column as text, as a CSV export or a text database table holds it."""
        return StructType([StructField(c.name, STRING, True) for c in self.columns])


def _c(name, dtype, required=False, length=None, optional=False):
    return ColumnSpec(name, dtype, required, length, optional)


STATE = TableSpec(
    "rent_state",
    "state_id",
    (
        _c("state_id", BIGINT),
        _c("state_name", STRING, True, 45),
        _c("state_code", STRING, True, 2),
    ),
)

CITY = TableSpec(
    "rent_city",
    "city_id",
    (
        _c("city_id", BIGINT),
        _c("city_name", STRING, True, 45),
        _c("state_id", BIGINT, True),
    ),
    (ForeignKey("state_id", "rent_state", "state_id"),),
)

CATEGORY = TableSpec(
    "rent_category",
    "category_id",
    (
        _c("category_id", BIGINT),
        _c("category_name", STRING, False, 45),
        _c("description", STRING, False, 45),
        _c("created_at", TIMESTAMP),
        _c("updated_at", TIMESTAMP),
    ),
)

PERSON = TableSpec(
    "rent_person",
    "person_id",
    (
        _c("person_id", BIGINT),
        _c("person_name", STRING, True, 45),
        _c("tax_id", STRING, True, 11),
        _c("birth_date", DATE, True),
        _c("address", STRING, True, 45),
        _c("phone", STRING, True, 45),
        _c("sex", STRING, True, 45),
    ),
)

LOCATION = TableSpec(
    "rent_location",
    "location_id",
    (
        _c("location_id", BIGINT),
        _c("postal_code", STRING, True, 8),
        _c("street_number", STRING, True, 10),
        _c("unit_type", STRING, False, 45),
        _c("landmark", STRING, False, 45),
        _c("city_id", BIGINT),
        _c("category_id", BIGINT),
    ),
    (
        ForeignKey("city_id", "rent_city", "city_id"),
        ForeignKey("category_id", "rent_category", "category_id"),
    ),
)

PROPERTY = TableSpec(
    "rent_property",
    "property_id",
    (
        _c("property_id", BIGINT),
        _c("location_id", BIGINT),
        _c("owner_id", BIGINT),
        _c("purchase_price", BIGINT),
        _c("monthly_rent", BIGINT),
        _c("area_m2", BIGINT, optional=True),
    ),
    (
        ForeignKey("location_id", "rent_location", "location_id"),
        ForeignKey("owner_id", "rent_person", "person_id"),
    ),
)

LEASE = TableSpec(
    "rent_lease",
    "lease_id",
    (
        _c("lease_id", BIGINT),
        _c("tenant_id", BIGINT, True),
        _c("amount", BIGINT, True),
        _c("term_date", DATE, True),
        _c("location_id", BIGINT, True),
        _c("broker_id", BIGINT, True),
        _c("property_id", BIGINT, True),
    ),
    (
        ForeignKey("tenant_id", "rent_person", "person_id"),
        ForeignKey("property_id", "rent_property", "property_id"),
    ),
)

LOG = TableSpec(
    "rent_log",
    "log_id",
    (
        _c("log_id", BIGINT),
        _c("title", STRING, True, 45),
        _c("description", STRING, True),
        _c("logged_at", TIMESTAMP, True),
    ),
)

#: The seven tables the source system loads, in load order.
SOURCE_TABLES: tuple[TableSpec, ...] = (STATE, CITY, CATEGORY, PERSON, LOCATION, PROPERTY, LEASE)
#: Every contract, the optional operations log included.
ALL_TABLES: tuple[TableSpec, ...] = SOURCE_TABLES + (LOG,)
CONTRACTS: Mapping[str, TableSpec] = {t.name: t for t in ALL_TABLES}


#: Table and column names of the Portuguese-language source schema, in each
#: contract's column order; files and database tables exported with these
#: names load unchanged (``rename_source_columns``).
SOURCE_NAMES: Mapping[str, tuple[str, tuple[str, ...]]] = {
    "rent_state": ("estado", ("idestado", "nome_estado", "sigla_estado")),
    "rent_city": ("cidade", ("idcidade", "nome", "estado")),
    "rent_category": ("categoria", ("idcategoria", "nome", "descricao", "data_criacao", "data_atualizacao")),
    "rent_person": (
        "pessoas",
        ("idpessoas", "nome", "cpf", "data_nascimento", "endereco", "telefone", "sexo"),
    ),
    "rent_location": (
        "localizacao",
        ("idlocalizacao", "cep", "numero_imovel", "complemento", "referencia", "cidade", "categoria"),
    ),
    "rent_property": (
        "imovel",
        ("idimovel", "localizacao", "proprietario", "preco_compra", "preco_aluguel", "area"),
    ),
    "rent_lease": (
        "locacao",
        ("idlocacao", "inquilino", "valor_contrato", "vigencia", "localizacao", "corretor", "imovel"),
    ),
    "rent_log": ("log", ("idlog", "titulo", "descricao", "data")),
}


def rename_source_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rename source-schema column names to the contract's; frames that
    already use the contract's names pass unchanged."""
    _, source_columns = SOURCE_NAMES[spec.name]
    renames = {
        src: dst
        for src, dst in zip(source_columns, spec.column_names)
        if src in df.columns and dst not in df.columns
    }
    return df.withColumnsRenamed(renames) if renames else df


def contract_for_source_table(source_table: str) -> TableSpec:
    """The contract of a table given by its source-schema name (``pessoas``...)."""
    for name, (source, _) in SOURCE_NAMES.items():
        if source == source_table:
            return CONTRACTS[name]
    raise KeyError(f"no contract for source table {source_table!r}")


def contract(name: str) -> TableSpec:
    try:
        return CONTRACTS[name]
    except KeyError:
        raise KeyError(f"no contract for table {name!r}") from None
