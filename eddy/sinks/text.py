"""Text file output: one rendered record per line."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_text_dir(lines: DataFrame, path: str) -> None:
    """Write a one-column frame as text part files in ``path``, replacing earlier output."""
    lines.write.mode("overwrite").text(path)


def write_single_text(lines: DataFrame, target: str) -> None:
    """Write a one-column frame as the single file ``target``, replacing earlier output.

    Rows are written in parallel as part files next to the target.  The parts
    are then joined into ``target``: on HDFS with ``concat`` and an
    overwriting rename (metadata only), elsewhere by streaming the parts into
    the target in part order.  The part folder, which this function created,
    is removed afterwards.
    """
    spark = lines.sparkSession
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    target_path = jvm.org.apache.hadoop.fs.Path(target)
    fs = target_path.getFileSystem(conf)
    parts_dir = target + ".parts"
    lines.write.mode("overwrite").text(parts_dir)
    statuses = fs.listStatus(jvm.org.apache.hadoop.fs.Path(parts_dir))
    parts = sorted(
        (s.getPath() for s in statuses if s.getPath().getName().startswith("part-")),
        key=lambda p: p.getName(),
    )
    if parts and fs.getScheme() == "hdfs":
        # Metadata-only join of the parts on HDFS, then an atomic replace.
        if len(parts) > 1:
            arr = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Path, len(parts) - 1)
            for i, p in enumerate(parts[1:]):
                arr[i] = p
            fs.concat(parts[0], arr)
        overwrite = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
        rename_opts = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
        rename_opts[0] = overwrite
        jvm.org.apache.hadoop.fs.FileContext.getFileContext(conf).rename(parts[0], target_path, rename_opts)
    else:
        # Elsewhere the parts are streamed, in order, into the replaced target.
        out = fs.create(target_path, True)
        try:
            for p in parts:
                stream = fs.open(p)
                try:
                    jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, out, conf, False)
                finally:
                    stream.close()
        finally:
            out.close()
    fs.delete(jvm.org.apache.hadoop.fs.Path(parts_dir), True)
