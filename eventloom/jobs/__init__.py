"""Built-in jobs that process fund administration events from a directory of input tables.

Every public function in the modules listed in `registry` is a job: it takes a SparkSession and the
input directory, and returns a DataFrame. Jobs that write output also take `output_dir`, which
defaults to a new directory under `spark.checkpoint.dir`. Jobs never modify their input tables.
"""
