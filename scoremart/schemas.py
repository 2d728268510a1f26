"""Declared schemas of the warehouse tables and of the landed inputs.

Every column is nullable: no table declares a key, so uniqueness is a
convention that the jobs keep, not something the storage enforces.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Field names of the three flat specification records of a detail row, in
# declared order. They contain spaces and are case-sensitive.
SYSTEM_INFO_FIELDS = ["Operating System", "Model", "Motherboard", "Power Plan", "Model ID"]
CPU_INFO_FIELDS = [
    "Name", "Topology", "Identifier", "Base Frequency", "Maximum Frequency",
    "L1 Instruction Cache", "L1 Data Cache", "L2 Cache", "L3 Cache", "Package",
    "Codename", "Instruction Sets", "Cluster 1", "Cluster 2",
]
MEMORY_INFO_FIELDS = ["Size", "Type", "Frequency", "Channels"]
# Workload names of the single-core and multi-core benchmark records.
WORKLOAD_FIELDS = [
    "File Compression", "Navigation", "HTML5 Browser", "PDF Renderer", "Photo Library",
    "Clang", "Text Processing", "Asset Compression", "Object Detection", "Background Blur",
    "Horizon Detection", "Object Remover", "HDR", "Photo Filter", "Ray Tracer",
    "Structure from Motion",
]

RECORD_FIELDS = {
    "system_info": SYSTEM_INFO_FIELDS,
    "cpu_info": CPU_INFO_FIELDS,
    "memory_info": MEMORY_INFO_FIELDS,
    "single_core_benchmarks": WORKLOAD_FIELDS,
    "multi_core_benchmarks": WORKLOAD_FIELDS,
}
FLAT_RECORDS = ["system_info", "cpu_info", "memory_info"]
WORKLOAD_RECORDS = ["single_core_benchmarks", "multi_core_benchmarks"]
RECORD_COLUMNS = FLAT_RECORDS + WORKLOAD_RECORDS

WORKLOAD = T.StructType([
    T.StructField("score", T.StringType()),
    T.StructField("description", T.StringType()),
])
FLAT_MAP = T.MapType(T.StringType(), T.StringType())
WORKLOAD_MAP = T.MapType(T.StringType(), WORKLOAD)


def _flat_struct(fields: list[str]) -> T.StructType:
    return T.StructType([T.StructField(f, T.StringType()) for f in fields])


def _workload_struct() -> T.StructType:
    return T.StructType([T.StructField(f, WORKLOAD) for f in WORKLOAD_FIELDS])


RECORD_STRUCTS = {
    "system_info": _flat_struct(SYSTEM_INFO_FIELDS),
    "cpu_info": _flat_struct(CPU_INFO_FIELDS),
    "memory_info": _flat_struct(MEMORY_INFO_FIELDS),
    "single_core_benchmarks": _workload_struct(),
    "multi_core_benchmarks": _workload_struct(),
}

FACT_COLUMNS = [
    "cpu_result_id", "frequency", "cores", "uploaded", "platform",
    "single_core_score", "multi_core_score", "cpu_model_id", "system_id",
]

CPU_MODEL_RESULTS = T.StructType([
    T.StructField("cpu_result_id", T.LongType()),
    T.StructField("frequency", T.StringType()),
    T.StructField("cores", T.LongType()),
    T.StructField("uploaded", T.TimestampNTZType()),
    T.StructField("platform", T.StringType()),
    T.StructField("single_core_score", T.LongType()),
    T.StructField("multi_core_score", T.LongType()),
    T.StructField("cpu_model_id", T.LongType()),
    T.StructField("system_id", T.LongType()),
])

CPU_MODEL_NAMES = T.StructType([
    T.StructField("cpu_model_id", T.LongType()),
    T.StructField("cpu_model", T.StringType()),
])

SYSTEM_NAMES = T.StructType([
    T.StructField("system_id", T.LongType()),
    T.StructField("system", T.StringType()),
])

CPU_MODEL_BENCHMARKS = T.StructType([
    T.StructField("cpu_model", T.StringType()),
    T.StructField("frequency", T.StringType()),
    T.StructField("cores", T.LongType()),
    T.StructField("single_core_score", T.LongType()),
    T.StructField("multi_core_score", T.LongType()),
])

DETAIL_SCALARS = [
    T.StructField("cpu_result_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("upload_date", T.TimestampNTZType()),
    T.StructField("views", T.LongType()),
    T.StructField("cpu_model_id", T.LongType()),
    T.StructField("cpu_codename", T.StringType()),
    T.StructField("single_core_score", T.LongType()),
    T.StructField("multi_core_score", T.LongType()),
]
DETAIL_SCALAR_COLUMNS = [f.name for f in DETAIL_SCALARS]

CPU_MODEL_DETAILS = T.StructType(
    DETAIL_SCALARS + [T.StructField(c, RECORD_STRUCTS[c]) for c in RECORD_COLUMNS]
)

DETAIL_DRAFTS = T.StructType([
    T.StructField("cpu_result_id", T.LongType()),
    T.StructField("cpu_model_id", T.LongType()),
] + [T.StructField(c, T.StringType()) for c in [
    "title", "upload_date", "views", "cpu_codename", "single_core_score", "multi_core_score",
] + RECORD_COLUMNS])

LISTING_ENTRIES = T.StructType([
    T.StructField("crawl_id", T.LongType()),
    T.StructField("search_term", T.StringType()),
    T.StructField("page_no", T.LongType()),
    T.StructField("position", T.LongType()),
    T.StructField("href", T.StringType()),
    T.StructField("system_text", T.StringType()),
    T.StructField("model_text", T.StringType()),
    T.StructField("uploaded_text", T.StringType()),
    T.StructField("platform_text", T.StringType()),
    T.StructField("single_core_text", T.StringType()),
    T.StructField("multi_core_text", T.StringType()),
])
ENTRY_TEXT_COLUMNS = [
    "href", "system_text", "model_text", "uploaded_text", "platform_text",
    "single_core_text", "multi_core_text",
]

CRAWL_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
    T.StructField("crawl_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])

TABLES = {
    "cpu_model_results": CPU_MODEL_RESULTS,
    "cpu_model_names": CPU_MODEL_NAMES,
    "system_names": SYSTEM_NAMES,
    "cpu_model_benchmarks": CPU_MODEL_BENCHMARKS,
    "cpu_model_details": CPU_MODEL_DETAILS,
    "detail_drafts": DETAIL_DRAFTS,
    "listing_entries": LISTING_ENTRIES,
    "crawl_pages": CRAWL_PAGES,
}
