"""Declared schemas of the site tables and of the reporting table.

Nothing in farebox infers a schema: every read names its columns and types.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
NTZ = T.TimestampNTZType()

POSTS = T.StructType(
    [
        T.StructField("ID", L),
        T.StructField("post_author", L),
        T.StructField("post_date", NTZ),
        T.StructField("post_modified", NTZ),
        T.StructField("post_title", S),
        T.StructField("post_status", S),
        T.StructField("post_type", S),
        T.StructField("post_name", S),
    ]
)

POSTMETA = T.StructType(
    [
        T.StructField("meta_id", L),
        T.StructField("post_id", L),
        T.StructField("meta_key", S),
        T.StructField("meta_value", S),
    ]
)

SITE_USERS = T.StructType(
    [
        T.StructField("id", L),
        T.StructField("user_login", S),
        T.StructField("email", S),
        T.StructField("created_at", NTZ),
        T.StructField("display_name", S),
    ]
)

# Text fields of an invoice extract file, in file order.  ``Miles`` is present only in
# newer files; the reporting table has no such column.
EXTRACT_FIELDS = [
    "ID",
    "Date_of_Service",
    "Time_of_Service",
    "Patient_Name",
    "dob_value",
    "CSN_MRN",
    "FORM_ID",
    "LEVEL_OF_SERVICE",
    "PICKUP_LOCATION",
    "DROPOFF_LOCATION",
    "Miles",
    "NOTES",
    "WAIT_TIME",
    "ORDER_TOTAL_AMOUNT",
    "DISTANCE",
    "DURATION",
]

INVOICE_UPLOADS = T.StructType(
    [T.StructField("upload_file", S), T.StructField("line_no", L)]
    + [T.StructField(name, S) for name in EXTRACT_FIELDS]
)

EXPORT_LINES = T.StructType(
    [
        T.StructField("export_file", S),
        T.StructField("line_no", L),
        T.StructField("line", S),
    ]
)

# One landed CSV file per row, header included.
LANDED_FILES = T.StructType([T.StructField("landed_file", S), T.StructField("content", S)])

SAVED_QUERIES = T.StructType(
    [
        T.StructField("query_name", S),
        T.StructField("sql_text", S),
        T.StructField("updated_at", NTZ),
    ]
)

DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", L),
        T.StructField("text", S),
        T.StructField("lang", S),
        T.StructField("source", S),
        T.StructField("n_chars", L),
    ]
)

TABLES = {
    "posts": POSTS,
    "postmeta": POSTMETA,
    "site_users": SITE_USERS,
    "invoice_uploads": INVOICE_UPLOADS,
    "export_lines": EXPORT_LINES,
    "landed_files": LANDED_FILES,
    "saved_queries": SAVED_QUERIES,
    "documents": DOCUMENTS,
}

# The typed reporting table: 15 nullable columns (the extract minus ``Miles``).
# Text columns carry a length limit in Unicode code points; None means unbounded.
REPORTING = T.StructType(
    [
        T.StructField("ID", T.IntegerType()),
        T.StructField("Date_of_Service", T.DateType()),
        T.StructField("Time_of_Service", S),
        T.StructField("Patient_Name", S),
        T.StructField("dob_value", S),
        T.StructField("CSN_MRN", S),
        T.StructField("FORM_ID", T.IntegerType()),
        T.StructField("LEVEL_OF_SERVICE", S),
        T.StructField("PICKUP_LOCATION", S),
        T.StructField("DROPOFF_LOCATION", S),
        T.StructField("NOTES", S),
        T.StructField("WAIT_TIME", S),
        T.StructField("ORDER_TOTAL_AMOUNT", T.DecimalType(12, 2)),
        T.StructField("DISTANCE", T.DecimalType(12, 4)),
        T.StructField("DURATION", S),
    ]
)

# Length limits of the reporting table's bounded text columns, in code points.
TEXT_LIMITS = {
    "Patient_Name": 255,
    "dob_value": 50,
    "CSN_MRN": 100,
    "LEVEL_OF_SERVICE": 100,
    "PICKUP_LOCATION": 500,
    "DROPOFF_LOCATION": 500,
    "WAIT_TIME": 50,
    "DURATION": 20,
}
