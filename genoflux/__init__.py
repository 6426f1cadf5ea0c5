"""genoflux: polygenic risk scoring at cohort scale on Apache Spark.

The package turns published GWAS summary statistics and a cohort's genotypes into
per-sample polygenic scores with DataFrame jobs:

* ``sources``    read raw tables (study files as text lines, panel ids, chains, packed genotypes)
* ``functions``  column expressions (allele keys, strand complement, id parsing, normal quantile)
* ``operators``  table-level jobs (maps, harmonisation, liftover, LD, weights, scoring)
* ``plans``      end-to-end jobs that compose the operators over all studies at once
* ``streaming``  incremental maintenance of result tables (resume and upsert of weight fits)

Every function takes and returns DataFrames; nothing that grows with variants or
samples is collected to the Spark driver.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python stages (Arrow UDFs) reference functions of this package. Pickling the package by
# value ships that code with each task, so executors need not have it installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
