"""File-name conventions of a sequencing delivery, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffixes that name a file's role after the sample id.
BAM_SUFFIX = "_Aligned.sortedByCoord.out.bam"
LOG_SUFFIX = "_Log.final.out"
GENE_RESULTS_SUFFIX = ".genes.results"
REPORT_SUFFIX = "_report.html"
QUANT_FILE = "quant.sf"
QUANT_FOLDER_SUFFIX = "_0.salmon.salmon"

# {sample}_S{number}_L{lane}_R{mate}_001.fastq.gz, sample as long as possible.
FASTQ_NAME = r"^(.+)_S(\d+)_L(\d+)_R(\d+)_001\.fastq\.gz$"


def base_name(path: Column) -> Column:
    """Last component of a slash-separated path."""
    return F.substring_index(path, "/", -1)


def parent_name(path: Column) -> Column:
    """Name of the directory that holds the file."""
    return F.substring_index(F.substring_index(path, "/", -2), "/", 1)


def strip_suffix(name: Column, suffix: str) -> Column:
    """``name`` without ``suffix``; null when it does not end with it."""
    return F.when(name.endswith(suffix), name.substr(F.lit(1), F.length(name) - len(suffix)))


def sample_from_bam(path: Column) -> Column:
    """Sample id of ``{sample}_Aligned.sortedByCoord.out.bam``."""
    return strip_suffix(base_name(path), BAM_SUFFIX)


def sample_from_log(path: Column) -> Column:
    """Sample id of ``{sample}_Log.final.out``."""
    return strip_suffix(base_name(path), LOG_SUFFIX)


def sample_from_gene_results(path: Column) -> Column:
    """Sample id of ``{sample}.genes.results``."""
    return strip_suffix(base_name(path), GENE_RESULTS_SUFFIX)


def sample_from_quant(path: Column) -> Column:
    """Sample id of ``{sample}_0.salmon.salmon/quant.sf``."""
    folder = parent_name(path)
    return F.when(base_name(path) == QUANT_FILE, F.coalesce(strip_suffix(folder, QUANT_FOLDER_SUFFIX), folder))


def fastq_parts(path: Column) -> Column:
    """Struct of sample, number, lane and mate parsed from a FASTQ file name.

    Fields are null when the base name does not follow the convention.
    """
    name = base_name(path)
    ok = name.rlike(FASTQ_NAME)

    def part(i: int) -> Column:
        return F.when(ok, F.regexp_extract(name, FASTQ_NAME, i))

    return F.struct(
        part(1).alias("sample_id"),
        part(2).cast("int").alias("number"),
        part(3).cast("int").alias("lane"),
        part(4).cast("int").alias("mate"),
    )


def read_name(name_line: Column) -> Column:
    """Read name of a FASTQ header: after the leading ``@`` up to the first space."""
    body = F.when(name_line.startswith("@"), name_line.substr(F.lit(2), F.length(name_line))).otherwise(name_line)
    return F.substring_index(body, " ", 1)
