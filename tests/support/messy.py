"""Random catalog generator that uses low-cardinality values so every edge case occurs. All data is synthetic."""

import json
import random
from decimal import Decimal

from shelfwright.operators.requests import (
    ALL_FILES_PATH,
    ONE_FILE_PATH,
    ONE_RELEASE_PATH,
    REPOSITORY_PATH,
)
from shelfwright.schemas import METADATA_FIELDS, PARTICIPANT_FIELDS, TABLE_SCHEMAS
from tests.support.catalogs import timestamp_at

PUBLIC_IDS = [
    "7c1e5a90-3b2d-4f68-9a41-d05be6c8f273",
    "e92f4b06-81d7-4c3a-b5e8-6f0a27d1c954",
    *(f"id-{number}" for number in range(40)),
    *("ID-1", "id-1 ", "", 'quote"', "back\\slash", "it's", "100%_", "ü😀"),
]
TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "Zeta",
    "é",
    "～",
    "😀",
    'comma, "quote"',
    "two\r\nlines\t\\",
]
LABELS = {
    "access": ["open"] * 12 + ["controlled"] * 4,
    "data_category": ["Imaging", "Transcriptomics"] * 6,
    "experimental_strategy": ["Scan", "Stain", "Sequence"] * 6,
    "sex": ["Female"] * 12,
    "tissue_type": ["Chronic Disease", "Acute Injury"] * 8,
    "redcap_id": [
        "1-1",
        "11",
        "1 1",
        "2-b",
        "2-B",
        "-",
        "É-1",
        "é-1",
        "3-3",
        "4-4",
        "5-5",
    ]
    * 3,
}
VERSIONS = [
    Decimal(text) for text in ("1.0", "1.1", "2.5", "3.0", "3.1", "6.0", "6.2", "9.5")
]
SUNSETS = [None] * 12 + [
    Decimal(text)
    for text in ("1.0", "2.5", "3.0", "3.0", "4.0", "6.0", "10.0", "10.0", "11.0")
]
SIZE_TEXTS = [
    None,
    "",
    "5",
    " 12 ",
    "+12",
    "-1",
    "0012",
    "12.0",
    "1,200",
    "1e3",
    "12\n",
    "\t7",
    "٣",
    "9" * 19,
]
VERSION_TEXTS = [
    "1.1",
    "2.5",
    "2.50",
    "2.55",
    "3",
    "+.31e1",
    "9.5",
    "6.",
    "v3",
    "nan",
    "3,0",
    " 3",
    "3\n",
    "1e999",
]

# Deliberately invalid UTF-8: Latin-1, a truncated sequence, an overlong encoding, a surrogate, and above U+10FFFF.
BAD_BYTES = [b"caf\xe9", b"\xe2\x82", b"\xc0\xaf", b"\xed\xa0\x80", b"\xf4\x90\x80\x80"]

# Deliberately corrupted payload lines.
BAD_LINES = [
    None,
    "",
    " ",
    "connection lost",
    '{"update":{"_index":"file_cases","_id":',
    '{"delete":{"_index":"file_cases","_id":"quote""}}',
    '{"delete":{"_index":"file_cases","_id":7}}',
    '{"delete":{"_index":"file_cases","_id":"id-1"}} x',
    '{"delete":{"_index":"file_cases","_id":"id-1"},"more":1}',
    '{"doc":"{}"}',
    "[1]",
]


def generate_messy_tables(seed):
    """Generate rows, as dicts, for all eleven tables."""
    gen = _RandomDataGenerator(seed)
    tables = {
        "data_file": [gen.file(file_id) for file_id in gen.file_ids],
        "file_participant": gen.repeat(
            [(gen.file_id(), gen.key(14)) for _ in range(150)]
        ),
        "participant": [
            (key, *map(gen.text, PARTICIPANT_FIELDS)) for key in range(1, 15)
        ],
        "doi_files": gen.repeat([(gen.file_id(), gen.key(6)) for _ in range(50)])
        + gen.editions(),
        "doi": [(key, gen.text("doi")) for key in range(1, 13)],
        "ar_file_info": gen.repeat([gen.release_row() for _ in range(130)]),
        "metadata_type": [
            (key, *map(gen.text, METADATA_FIELDS)) for key in range(1, 11)
        ],
        "file_cases": [
            gen.stored_document(doc_id)
            for doc_id in [*gen.sample(PUBLIC_IDS, 36), "unknown"]
        ],
        "index_request": gen.repeat([gen.request(key) for key in range(1, 121)]),
        "bulk_line": gen.repeat(
            [line for key in range(1, 61) for line in gen.payload(key)]
        ),
        "participant_change": gen.repeat([gen.change(key) for key in range(1, 31)]),
    }
    return {
        name: [
            (
                row
                if isinstance(row, dict)
                else dict(zip(TABLE_SCHEMAS[name].names, row, strict=True))
            )
            for row in rows
        ]
        for name, rows in tables.items()
    }


class _RandomDataGenerator(random.Random):
    file_ids = [*range(1, 66), *range(2**32, 2**32 + 5)]

    def chance(self, probability):
        return self.random() < probability

    def repeat(self, rows):
        rows = rows + self.sample(rows, len(rows) // 8)
        self.shuffle(rows)
        return rows

    def key(self, max_key):
        return None if self.chance(0.05) else self.randint(1, max_key + 1)

    def file_id(self):
        return self.choice([*self.file_ids, None, None, 999, 999])

    def text(self, column):
        return self.choice(TEXTS + LABELS.get(column, []))

    def moment(self):
        return timestamp_at(
            self.randrange(0, 60, 5), microseconds=self.choice([0, 0, 0, 1])
        )

    def file(self, file_id):
        public_id = self.choice([*PUBLIC_IDS, None, None, None])
        file_name = self.choice(
            [
                f"{public_id}_scan.tif",
                f"{public_id}_",
                "😀" * 38 + "x",
                "scan.tif",
                self.text("name"),
            ]
        )
        package_id = self.choice(
            [None, "", *(f"package-{number}" for number in range(20))]
        )
        return (
            file_id,
            public_id,
            file_name,
            self.choice([None, -1, 0, 5, 5, 5, 2**40]),
            package_id,
        )

    def editions(self):
        file_ids_by_doi = {
            8: range(1, 6),
            9: range(1, 6),
            10: range(1, 5),
            11: range(2, 7),
        }
        return [
            (file_id, doi_id)
            for doi_id, file_ids in file_ids_by_doi.items()
            for file_id in file_ids
        ]

    def release_row(self):
        return (
            self.file_id(),
            self.key(10),
            self.choice([*VERSIONS, None]),
            self.choice(SUNSETS),
        )

    def maybe(self, value):
        return None if self.chance(0.1) else value

    def cases(self):
        length = self.randint(0, 4)

        def generate_values(column):
            return self.maybe(
                [
                    self.text(column)
                    for _ in range(length + self.choice([0] * 14 + [-1, 1]))
                ]
            )

        samples = {
            name: generate_values(name)
            for name in ("tissue_type", "sample_type", "protocol")
        }
        return self.maybe(
            {
                "tissue_source": generate_values("tissue_source"),
                "samples": self.maybe(
                    {"participant_id": generate_values("redcap_id"), **samples}
                ),
                "demographics": self.maybe(
                    {"sex": generate_values("sex"), "age": generate_values("age")}
                ),
            }
        )

    def stored_document(self, doc_id):
        return {
            name: self.text(name)
            for name in (*METADATA_FIELDS, "package_id", "doi", "curator_note")
        } | {
            "doc_id": doc_id,
            "file_id": self.choice([doc_id, doc_id, None, "other"]),
            "file_name": self.choice([f"{doc_id}_scan.tif", "100xx_scan.tif", None]),
            "file_size": self.choice(SIZE_TEXTS),
            "dois": self.maybe([self.text("doi") for _ in range(self.randint(0, 4))]),
            "cases": self.cases(),
        }

    def request(self, request_id):
        paths = [
            *[ONE_FILE_PATH + self.choice(PUBLIC_IDS[:3])] * 5,
            *[ONE_FILE_PATH + self.choice([*PUBLIC_IDS, "a/b", "line\nbreak"])] * 6,
            *[ONE_RELEASE_PATH + self.choice(VERSION_TEXTS)] * 5,
            self.choice([ALL_FILES_PATH, REPOSITORY_PATH]),
            self.choice(
                [
                    "/",
                    ALL_FILES_PATH + "/",
                    ALL_FILES_PATH + "\n",
                    ALL_FILES_PATH.upper(),
                ]
            ),
        ]
        return (
            request_id,
            self.moment(),
            self.choice(["GET", "PUT"] * 5 + ["POST", "get"]),
            self.choice(paths),
        )

    def part_of(self, value):
        if not isinstance(value, dict):
            return value
        return {
            name: self.part_of(field_value)
            for name, field_value in value.items()
            if self.chance(0.5)
        }

    def payload(self, request_id):
        lines = []
        for _ in range(self.randint(1, 5)):
            target = {
                "_index": self.choice(["file_cases"] * 9 + ["other"]),
                "_id": self.choice(PUBLIC_IDS[-30:]),
            }
            document = self.stored_document("ignored") | {
                "file_size": self.choice([None, 12, 2**40]),
                "extra": 1,
            }
            if self.chance(0.25):
                lines.append(json.dumps({"delete": target}))
            else:
                lines.append(json.dumps({"update": target}))
                lines.append(
                    json.dumps({"doc": self.part_of(document), "doc_as_upsert": True})
                )
        return [
            (
                request_id,
                line_no,
                self.moment(),
                self.choice(BAD_LINES) if self.chance(0.12) else line,
            )
            for line_no, line in enumerate(lines, 1)
            if self.chance(0.95)
        ]

    def change(self, change_id):
        texts = [
            self.choice([self.text(name), "\ufeffmark", "\ufffd"])
            for name in PARTICIPANT_FIELDS
        ]
        encoded_values = [None if text is None else text.encode() for text in texts]
        encoded_values = [
            self.choice(BAD_BYTES) if self.chance(0.08) else value
            for value in encoded_values
        ]
        return (
            change_id,
            self.randint(5, 17),
            self.moment(),
            self.chance(0.25),
            *encoded_values,
        )
