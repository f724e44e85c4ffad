"""Detect image formats from file content and decode them with the readers used by Spark's image data source.

That source only accepts whole directories, which it lists in a single process. ``PictureReader.java`` applies the same
ImageIO readers to a column in the executor JVMs, so tables, listings and streams can hold any format. It is compiled
on first use with Spark's bundled Janino compiler, so no build or install step is required.
"""

from __future__ import annotations

import io
import zipfile
from importlib import resources
from threading import Lock
from weakref import WeakSet

from py4j.java_gateway import JavaObject, get_java_class
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_udf, coalesce, substring, when

from lensgraft.session import get_shared_dir
from lensgraft.sources import storage

# Magic bytes for each format, as regexes over the hex-encoded header. ImageIO requires a plugin to read WebP and
# HEIF.
SIGNATURES = {
    "jpeg": "FFD8FF",
    "png": "89504E470D0A1A0A",
    "gif": "474946383[79]61",
    "bmp": "424D.{8}00000000",
    "tiff": "49492A00|4D4D002A",
    "webp": "52494646.{8}57454250",
    "heif": ".{8}66747970(68656963|6D696631|61766966)",
}

_READER = "PictureReader"
_FUNCTION = "lensgraft_read_picture"
_PIXELS_SCHEMA = "height int, width int, nchannels int, data binary"
_registering, _registered = Lock(), WeakSet()


def detect_format(content: Column) -> Column:
    """Detect the image format from magic bytes, regardless of file extension. Return null if none matches."""
    header_hex = F.hex(substring(content, 1, 12))
    return coalesce(
        *(
            when(header_hex.rlike(f"^({pattern})"), name)
            for name, pattern in SIGNATURES.items()
        )
    )


def read_picture(spark: SparkSession, content: Column) -> Column:
    """Decode to a struct of ``height``, ``width``, ``nchannels`` and ``data``; null for corrupt or non-image files.

    An image with an unsupported format or size fails the job to prevent silent data loss.
    """
    with _registering:
        if spark not in _registered:
            _register_decoder_udf(spark)
            _registered.add(spark)
    return call_udf(_FUNCTION, content, detect_format(content))


def _register_decoder_udf(spark: SparkSession) -> None:
    compiler = getattr(spark._jvm, "org.codehaus.janino.SimpleCompiler")()
    compiler.cook(resources.files(__package__).joinpath(f"{_READER}.java").read_text())

    jar = storage.qualify_path(
        spark,
        f"{get_shared_dir(spark)}/picture-reader-{spark.sparkContext.applicationId}.jar",
    )
    if not storage.exists(spark, jar):
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, bytecode in compiler.getBytecodes().items():
                archive.writestr(f"{name}.class", bytes(bytecode))
        storage.write_bytes(spark, jar, buffer.getvalue())
        spark.sparkContext._jsc.addJar(jar)

    reader = compiler.getClassLoader().loadClass(_READER).newInstance()
    decoder_udf = _create_java_udf(spark, reader, _PIXELS_SCHEMA)
    # The UDF is deterministic; the flag only stops the optimizer from inlining this expensive call into filters.
    spark._jsparkSession.udf().register(_FUNCTION, decoder_udf.asNondeterministic())


def _create_java_udf(
    spark: SparkSession, function: JavaObject, return_type: str
) -> JavaObject:
    """Call the ``functions.udf(UDF2, DataType)`` overload via reflection.

    Py4J also matches ``udf(Object, DataType)``, which Spark rejects. It picks whichever overload the JVM lists
    first, and that order varies between JVMs.
    """
    jvm = spark._jvm
    gateway = spark.sparkContext._gateway
    functions, udf2, data_type = (
        getattr(jvm, f"org.apache.spark.sql.{name}")
        for name in ("functions", "api.java.UDF2", "types.DataType")
    )
    signature = gateway.new_array(jvm.java.lang.Class, 2)
    arguments = gateway.new_array(jvm.java.lang.Object, 2)
    signature[0], signature[1] = get_java_class(udf2), get_java_class(data_type)
    arguments[0], arguments[1] = function, data_type.fromDDL(return_type)
    return get_java_class(functions).getMethod("udf", signature).invoke(None, arguments)
