import os
import shutil
from cardwatch.streaming import jobs, sources
from cardwatch.schemas import TX_MESSAGES


def _split_messages(spark, sf_dir, folder, parts):
    """Copies the stored messages into ``parts`` files, written one after the other."""
    msgs = spark.read.schema(TX_MESSAGES).parquet(sf_dir + "/tx_messages.parquet").toPandas()
    chunks = [msgs.iloc[i::parts] for i in range(parts)]
    os.makedirs(folder, exist_ok=True)
    return chunks


def _write_chunk(spark, chunk, folder, i):
    spark.createDataFrame(chunk, TX_MESSAGES).coalesce(1).write.parquet(f"{folder}/tmp{i}")
    part = [f for f in os.listdir(f"{folder}/tmp{i}") if f.endswith(".parquet")][0]
    shutil.copy(f"{folder}/tmp{i}/{part}", f"{folder}/in/chunk{i}.parquet")


def test_running_counts_survive_a_restart(spark, sf_small, scratch):
    chunks = _split_messages(spark, sf_small, scratch, 2)
    os.makedirs(scratch + "/in")
    _write_chunk(spark, chunks[0], scratch, 0)
    out, ckpt = scratch + "/counts", scratch + "/ckpt"

    def run():
        stream = sources.stream_source(spark, scratch + "/in", file_glob="chunk*.parquet")
        jobs.topic_counts(stream, out, ckpt).awaitTermination()

    run()
    _write_chunk(spark, chunks[1], scratch, 1)
    run()
    got = {r.topic: r.n for r in spark.read.parquet(out).collect()}
    stored = spark.read.parquet(sf_small + "/tx_messages.parquet").groupBy("topic").count().collect()
    assert got == {r.topic: r["count"] for r in stored}
