"""Schemas for the registry tables and the two delivered sources."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from vidalens.sources.encodings import normalize_encoding

ENROLMENT_SCHEMA = {
    "id_beneficiario": "bigint",
    "cd_operadora": "bigint",
    "tp_sexo": "string",
    "dt_nascimento": "int",
    "cd_bene_motiv_cancelamento": "string",
    "id_plano": "bigint",
    "sg_uf": "string",
    "cd_municipio": "bigint",
    "dt_contratacao": "date",
    "dt_cancelamento": "date",
}

BENEFICIARIES_SCHEMA = {**ENROLMENT_SCHEMA, "dt_carga": "timestamp_ntz"}

MOVEMENTS_SCHEMA = {
    "id_movimento": "bigint",
    "tp_movimento": "string",
    "dt_movimento": "timestamp_ntz",
    **BENEFICIARIES_SCHEMA,
}

PLAN_HOSPITALS_SCHEMA = {
    "id_plano": "bigint",
    "cd_operadora": "string",
    "contratacao": "string",
    "de_tipo_contratacao": "string",
    "sg_uf": "string",
    "id_estabelecimento": "bigint",
    "nm_prestador": "string",
    "cd_municipio": "bigint",
    "dt_vinculo_inicio": "date",
    "dt_vinculo_fim": "date",
}

OPERATOR_LIST_SCHEMA = {"pos": "bigint", "cd_operadora": "bigint"}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class Source:
    """Definition of a file-based data source.

    Attributes:
        name: display name used in reports.
        table: name of the source's typed table in a registry.
        columns: the table's column names mapped to their SQL types.
        required: header names that a file must have for the indicators to be correct.
        encoding: character encoding of the files; an unsupported one raises ValueError.
        headers: header name overrides by column; the default is the upper-cased column name.
    """

    name: str
    table: str
    columns: Mapping[str, str]
    required: tuple[str, ...]
    encoding: str
    headers: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        object.__setattr__(self, "encoding", normalize_encoding(self.encoding))

    def header_of(self, column: str) -> str:
        """Return the header name that the source files use for a column."""
        return self.headers.get(column, column.upper())

    def encoded_as(self, encoding: str | None) -> Source:
        """Return a copy of this source with the given encoding, or the current one if None."""
        return replace(self, encoding=encoding or self.encoding)


BENEFICIARY_FILES = Source(
    name="beneficiaries",
    table="beneficiaries",
    columns=ENROLMENT_SCHEMA,
    required=("CD_OPERADORA", "TP_SEXO", "DT_NASCIMENTO", "CD_BENE_MOTIV_CANCELAMENTO"),
    encoding="UTF-8",
)

PLAN_FILES = Source(
    name="plans",
    table="plan_hospitals",
    columns={**PLAN_HOSPITALS_SCHEMA, "cd_operadora": "bigint"},
    required=(
        "ID_PLANO",
        "CD_OPERADORA",
        "CONTRATACAO",
        "DE_TIPO_CONTRATACAO",
        "SG_UF",
    ),
    encoding="ISO-8859-1",
)

SOURCES = (BENEFICIARY_FILES, PLAN_FILES)
