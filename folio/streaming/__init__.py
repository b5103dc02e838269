"""Incremental jobs: request streams, landed-file streams and the
restartable merge of newly landed files into the enriched table.

Stream sinks are written per micro-batch into ``batch_id=<n>`` folders in
overwrite mode, so a micro-batch that is replayed after a failure replaces
its own output instead of adding to it; together with the checkpointed
source offsets this gives exactly-once results across stops and restarts.
"""
