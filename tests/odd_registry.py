"""A small edge-case registry with frequent ties, nulls, duplicates and malformed values.

All data is synthetic, including the deliberately garbled text.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.support import make_arrow_table
from vidalens.sources import schemas

ARCHIVE_SCHEMA = {"file_name": "string", "line_no": "bigint", "raw_line": "string"}
OPERATOR_REGISTER_SCHEMA = {
    "cd_operadora": "bigint",
    "nm_operadora": "string",
    "ds_modalidade": "string",
    "sg_uf": "string",
}
MUNICIPALITIES_SCHEMA = {
    "cd_municipio": "bigint",
    "nm_municipio": "string",
    "sg_uf": "string",
    "nm_regiao": "string",
}
AGE_BRACKETS_SCHEMA = {
    "bracket_id": "bigint",
    "scheme": "string",
    "label": "string",
    "min_age": "int",
    "max_age": "int",
}

STATES = [
    "SP",
    "SP",
    "RJ",
    "MG",
    "sp",
    " RJ",
    "RJ ",
    "",
    " ",
    "XX",
    "01",
    "a/b=c",
    None,
]
DATES = [date(2019, 12, 31), date(2020, 1, 1), date(2020, 2, 29), date(2022, 7, 15)]
DATES += [
    date(2023, 6, 30),
    date(2023, 7, 1),
    date(2024, 6, 30),
    date(2024, 7, 1),
    None,
]
CONTRACT_LABELS = [
    "COLETIVO EMPRESARIAL",
    "INDIVIDUAL OU FAMILIAR",
    "COLETIVO POR ADESÃO",
]

ENROLMENT_VALUES = {
    "cd_operadora": [1, 1, 1, 2, 3, 0, -4, 2**40, None, *range(10, 28)],
    "tp_sexo": ["F", "M", "f", " M ", "I", "", None],
    "dt_nascimento": [
        2010,
        2009,
        2008,
        1990,
        1965,
        1964,
        1962,
        1960,
        1944,
        1914,
        1913,
        2024,
    ]
    + [2025, 87, 0, None],
    "cd_bene_motiv_cancelamento": [None, None, None, None, "41", "041", " ", ""],
    "id_plano": [*range(1, 30), 99, None],
    "sg_uf": STATES,
    "cd_municipio": [1, 2, 3, 9, None],
    "dt_contratacao": DATES,
    "dt_cancelamento": DATES + [None] * 8,
}

PLAN_VALUES = {
    "id_plano": [*range(-1, 36), None],
    "cd_operadora": [
        "000001",
        "1",
        " 01 ",
        "+2",
        "2",
        "000005",
        "-4",
        "0",
        "10",
        "11",
        "1.0",
    ]
    + ["1e1", "\t1", "N/D", "", " ", "9" * 25, None],
    "contratacao": ["Empresarial", "Adesão", "", None],
    "de_tipo_contratacao": CONTRACT_LABELS * 3
    + ["Coletivo por adesao ", "COLETIVO POR ADESÃO", "COLETIVO POR ADES\ufffdO"]
    + [
        "colétivo empresarial",
        "COLETIVO  EMPRESARIAL",
        "COLETIVO EMPRESARIAL",
        "",
        None,
    ],
    "sg_uf": STATES,
    "id_estabelecimento": [1, 2, 63, 64, -1, -64, 2**50, None],
    "nm_prestador": ["Clínica A", None],
    "cd_municipio": [1, 2, 4, 5, None],
    "dt_vinculo_inicio": DATES,
    "dt_vinculo_fim": DATES + [None] * 12,
}

BENEFICIARY_FILES = {
    "plain.csv": [
        "ID_BENEFICIARIO;CD_OPERADORA;TP_SEXO;DT_NASCIMENTO;CD_BENE_MOTIV_CANCELAMENTO;SG_UF",
        "1;000001;F;2009;;SP",
        "1;000001;F;2009;;SP",
        "",
        "   ",
        "2; 2 ;m; 1950 ;041;sp",
        "3;N/D;F;1990-01-01; ;",
        "4;3",
        "5;3;F;99999999999;;SP;;S",
        "6;3;F;N/I;;SP",
        ";;;;;",
        "#7;3;F;1960;;SP",
        "ID_BENEFICIARIO;CD_OPERADORA;TP_SEXO;DT_NASCIMENTO;CD_BENE_MOTIV_CANCELAMENTO;SG_UF",
    ],
    "quoted 100% [new]+1.csv": [
        '"NM_BAIRRO";"DT_NASCIMENTO";"CD_OPERADORA";"VL_MENSALIDADE";"SG_UF";"DT_CONTRATACAO"',
        '"Conjunto; Bloco B";"1964";"3";"10.50";"MG";2020-02-29',
        '"";"";"1";"-3";"";2021-01-31',
        '"Vila \\";"2030";"1";"7";" RJ";',
    ],
    "header_only.csv": [
        "CD_OPERADORA;TP_SEXO;DT_NASCIMENTO;CD_BENE_MOTIV_CANCELAMENTO;UNUSED"
    ],
    "lower_case.csv": ["cd_operadora;DT_NASCIMENTO; SG_UF", "1;1950;MG"],
    "no_header.csv": [None, "1;2;3"],
    "broken.csv.tmp": ["CD_OPERADORA;DT_NASCIMENTO", "1;1950"],
    "LOUD.CSV": ["CD_OPERADORA;DT_NASCIMENTO", "1;1950"],
}

PLAN_FILES = {
    "network.csv": [
        "ID_PLANO;CD_OPERADORA;CONTRATACAO;DE_TIPO_CONTRATACAO;SG_UF;DT_VINCULO_FIM",
        "3000000000;000003;Adesão;COLETIVO POR ADESÃO;SP;2023-02-29",
        "2;3;Empresarial;COLETIVO EMPRESARIAL;SP;",
        "",
        "2;3;Adesão;COLETIVO POR ADESAO;rj;",
        "2;99999999999999999999;Adesão;COLETIVO POR ADESÃO;SP;",
        "4;1;Individual;INDIVIDUAL OU FAMILIAR",
    ],
    "swapped.csv": [
        '"DE_TIPO_CONTRATACAO";"NM_PRESTADOR";"CD_OPERADORA"',
        f'"INDIVIDUAL OU FAMILIAR";"Clínica; {"São João " * 3000}";"3"',
    ],
    "notes.txt": ["Remessa", "ponto e vírgula; cabeçalho"],
}


def _random_record(rng: Random, values: dict[str, list]) -> dict:
    return {name: rng.choice(choices) for name, choices in values.items()}


def _with_copies(rng: Random, records: list[dict]) -> list[dict]:
    with_duplicates = records + records[::7] + records[::21]
    rng.shuffle(with_duplicates)
    return with_duplicates


def generate_enrolments(rng: Random, size: int) -> list[dict]:
    records = [
        {
            "id_beneficiario": rng.randrange(-5, size),
            "dt_carga": datetime(2024, rng.choice([5, 6]), 30),
            **_random_record(rng, ENROLMENT_VALUES),
        }
        for _ in range(size)
    ]
    return _with_copies(rng, records)


def movements(rng: Random, size: int) -> list[dict]:
    movement_types = [
        "INCLUSAO",
        "MUDANCA",
        "CANCELAMENTO",
        "REATIVACAO",
        "EXCLUSAO",
        "exclusao",
    ]
    records = []
    for movement_id in range(size):
        movement_type = rng.choice(movement_types)
        event_time = datetime(2024, 7, 31) + timedelta(
            hours=rng.choice([0, 23, 24, 900])
        )
        load_delay = timedelta(
            seconds=rng.choice([-60, 0, 86400, 86400.000001, 4_000_000])
        )
        records.append(
            {
                "id_movimento": movement_id,
                "tp_movimento": movement_type,
                "dt_movimento": event_time,
                "dt_carga": event_time + load_delay,
                "id_beneficiario": rng.randrange(-20, size // 3),
                **(
                    {}
                    if movement_type == "EXCLUSAO"
                    else _random_record(rng, ENROLMENT_VALUES)
                ),
            }
        )
    return _with_copies(rng, records)


def make_archive_records(
    files: dict[str, list[str | None]], encoding: str | None = None
) -> list[dict]:
    return [
        {
            "file_name": name,
            "line_no": line_no,
            "raw_line": line.encode(encoding) if encoding else line,
        }
        for name, lines in files.items()
        for line_no, line in reversed(list(enumerate(lines)))
        if line is not None
    ]


def write_registry(folder: Path, size: int = 600, seed: int = 1) -> str:
    """Write all registry tables as Parquet. With ``size=0``, only the lookup tables have rows."""
    rng = Random(seed)
    plan_hospitals = _with_copies(
        rng, [_random_record(rng, PLAN_VALUES) for _ in range(size // 2)]
    )
    fact_tables = {
        "beneficiaries": (schemas.BENEFICIARIES_SCHEMA, generate_enrolments(rng, size)),
        "beneficiary_updates": (schemas.MOVEMENTS_SCHEMA, movements(rng, size // 2)),
        "plan_hospitals": (schemas.PLAN_HOSPITALS_SCHEMA, plan_hospitals),
        "beneficiary_lines": (
            ARCHIVE_SCHEMA,
            make_archive_records(BENEFICIARY_FILES if size else {}),
        ),
        "plan_lines": (
            {**ARCHIVE_SCHEMA, "raw_line": "binary"},
            make_archive_records(PLAN_FILES if size else {}, "latin-1"),
        ),
    }
    operators = [
        (code, f"Op; {code}", ["A", "B", None][code % 3], "SP") for code in range(1, 22)
    ]
    municipalities = [
        (1, "Um", "SP", "Sudeste"),
        (2, "Dois", "RJ", "Sudeste"),
        (3, "Três", "BA", "Nordeste"),
    ]
    age_ranges = [
        (None, 15),
        (15, 59),
        (60, None),
        (None, None),
        (40, 30),
        (300, 900),
        (15, 15),
    ]
    lookup_tables = {
        "selected_operators": (
            schemas.OPERATOR_LIST_SCHEMA,
            [(0, 2), (1, 999), (2, 3), (5, 5), (8, -4), (9, 2), (14, 1)],
        ),
        "operators": (OPERATOR_REGISTER_SCHEMA, operators),
        "municipalities": (MUNICIPALITIES_SCHEMA, municipalities),
        "age_brackets": (
            AGE_BRACKETS_SCHEMA,
            [(n, "s", "same", *bounds) for n, bounds in enumerate(age_ranges)],
        ),
    }
    tables = fact_tables | {
        name: (columns, [dict(zip(columns, values)) for values in records])
        for name, (columns, records) in lookup_tables.items()
    }
    for name, (columns, records) in tables.items():
        pq.write_table(make_arrow_table(columns, records), folder / f"{name}.parquet")
    return str(folder)
