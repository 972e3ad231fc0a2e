"""quarry: large-scale data-mining jobs written as Spark DataFrame plans.

Families of jobs, each taking and returning DataFrames so the heavy work runs
on the executors:

* near-duplicate text detection (shingles, exact Jaccard, MinHash, LSH banding)
* frequent itemsets and association rules (level-wise A-Priori)
* add/delete edge streams: live edges, exact and sampled triangle counting
* spectral analysis of graphs (sparse matrices, block eigen-solvers, k-means)
* balanced k-way graph partitioning by neighbour colour swaps

``quarry.operators`` holds the algorithms, ``quarry.sources`` the parsers of
raw inputs, ``quarry.functions`` reusable column expressions,
``quarry.plans`` ready-made queries over a folder of parquet tables and the
end-to-end jobs, ``quarry.streaming`` the Structured Streaming jobs.
"""

__version__ = "0.1.0"
