"""seqframe: transcriptome sequencing cohorts as Spark DataFrames.

Reads, alignments, annotations, sample sheets and expression tables are
long-format DataFrames keyed by sample.  Every operator is a
``DataFrame -> DataFrame`` function that runs over a whole cohort in one
Spark job; ``seqframe.plans`` wires the operators to a folder of Parquet
tables, and ``seqframe.streaming`` keeps results current as files arrive.
"""

__version__ = "0.1.0"
