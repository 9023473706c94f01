"""Model calls over text columns.

The caller supplies the model as a picklable *factory*: a zero-argument
callable that Spark ships to the executors and calls once per task to get a
client (or classifier).  Rows travel to Python workers in Arrow batches via
``mapInPandas``; everything around the call (prompt building, label
checking, parsing) is Spark expressions.
"""
