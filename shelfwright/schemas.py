"""Schema definitions for the catalog tables, logs and search documents."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = LongType()
TEXT = StringType()
TEXT_LIST = ArrayType(TEXT)
VERSION = DecimalType(5, 1)

INDEX_NAME = "file_cases"

FILE_FIELDS = ("file_name", "file_size", "package_id")
PARTICIPANT_FIELDS = (
    "redcap_id",
    "sample_type",
    "tissue_type",
    "age_binned",
    "sex",
    "protocol",
    "tissue_source",
)
METADATA_FIELDS = (
    "access",
    "platform",
    "experimental_strategy",
    "data_category",
    "workflow_type",
    "data_format",
    "data_type",
)


def struct(**fields: DataType) -> StructType:
    """Build a struct type with nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


STAGING_SCHEMAS = {
    "data_file": struct(
        file_id=ID,
        dl_file_id=TEXT,
        file_name=TEXT,
        file_size=LongType(),
        package_id=TEXT,
    ),
    "file_participant": struct(file_id=ID, participant_id=ID),
    "participant": struct(participant_id=ID, **dict.fromkeys(PARTICIPANT_FIELDS, TEXT)),
    "doi_files": struct(file_id=ID, doi_id=ID),
    "doi": struct(doi_id=ID, doi=TEXT),
    "ar_file_info": struct(
        file_id=ID,
        metadata_type_id=ID,
        release_version=VERSION,
        release_sunset_version=VERSION,
    ),
    "metadata_type": struct(
        metadata_type_id=ID, **dict.fromkeys(METADATA_FIELDS, TEXT)
    ),
}

CASES_SCHEMA = struct(
    tissue_source=TEXT_LIST,
    samples=struct(
        participant_id=TEXT_LIST,
        tissue_type=TEXT_LIST,
        sample_type=TEXT_LIST,
        protocol=TEXT_LIST,
    ),
    demographics=struct(sex=TEXT_LIST, age=TEXT_LIST),
)

# Maps each parallel array in a search document to its source participant column.
# The same position (slot) in all seven arrays describes one participant.
CASE_LISTS = {
    "cases.tissue_source": "tissue_source",
    "cases.samples.participant_id": "redcap_id",
    "cases.samples.tissue_type": "tissue_type",
    "cases.samples.sample_type": "sample_type",
    "cases.samples.protocol": "protocol",
    "cases.demographics.sex": "sex",
    "cases.demographics.age": "age_binned",
}
STUDY_ID_LIST = "cases.samples.participant_id"

# The mapping of a newly built index.
DOCUMENT_SCHEMA = struct(
    doc_id=TEXT,
    access=TEXT,
    platform=TEXT,
    experimental_strategy=TEXT,
    data_category=TEXT,
    workflow_type=TEXT,
    file_id=TEXT,
    file_name=TEXT,
    data_format=TEXT,
    file_size=LongType(),
    data_type=TEXT,
    package_id=TEXT,
    dois=TEXT_LIST,
    cases=CASES_SCHEMA,
)

# Documents for the repository search page. Arrays hold distinct values, and ``release_version`` holds a label.
REPOSITORY_DOCUMENT_SCHEMA = struct(
    file_id=TEXT,
    access=TEXT,
    platform=TEXT,
    experimental_strategy=TEXT_LIST,
    data_category=TEXT,
    workflow_type=TEXT_LIST,
    file_name=TEXT,
    data_format=TEXT,
    file_size=LongType(),
    data_type=TEXT,
    package_id=TEXT,
    dois=TEXT_LIST,
    redcap_id=TEXT_LIST,
    sample_type=TEXT_LIST,
    tissue_type=TEXT_LIST,
    protocol=TEXT_LIST,
    sex=TEXT_LIST,
    age_binned=TEXT_LIST,
    tissue_source=TEXT_LIST,
    release_version=TEXT_LIST,
    participant_id_sort=TEXT,
    file_name_sort=TEXT,
    platform_sort=TEXT,
)


def with_fields(schema: StructType, **fields: DataType) -> StructType:
    """Return the schema with the given fields, replacing the types of existing ones and appending new ones."""
    return struct(**{field.name: field.dataType for field in schema} | fields)


def without_fields(schema: StructType, *names: str) -> StructType:
    """Return the schema without the named fields."""
    return StructType([field for field in schema if field.name not in names])


# The production index uses a legacy mapping: file sizes as strings, plus two fields not sourced from staging.
STORED_DOCUMENT_SCHEMA = with_fields(
    DOCUMENT_SCHEMA, file_size=TEXT, doi=TEXT, curator_note=TEXT
)

TABLE_SCHEMAS = STAGING_SCHEMAS | {
    INDEX_NAME: STORED_DOCUMENT_SCHEMA,
    "index_request": struct(
        request_id=ID, received_at=TimestampType(), http_method=TEXT, url_path=TEXT
    ),
    "bulk_line": struct(
        request_id=ID, line_no=LongType(), sent_at=TimestampType(), line_text=TEXT
    ),
    "participant_change": struct(
        change_id=ID,
        participant_id=ID,
        changed_at=TimestampType(),
        withdrawn=BooleanType(),
        **dict.fromkeys(PARTICIPANT_FIELDS, BinaryType()),
    ),
}
