"""Java implementation of the boosting pass tasks, compiled against the running Spark once per application."""

import logging
import shutil
import subprocess
import tempfile
import threading
import zipfile
from pathlib import Path
from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaObject
from pyspark import SparkContext, SparkFiles

log = logging.getLogger(__name__)

_JAVAC_OPTIONS = (
    "-proc:none",
    "-nowarn",
    "-J-Xmx256m",
    "-J-XX:+UseSerialGC",
    "-J-XX:TieredStopAtLevel=1",
)
# Spark also launches its driver and executors with this module.
_MODULES = "--add-modules=jdk.incubator.vector"
_loaded: WeakKeyDictionary[SparkContext, JavaObject | None] = WeakKeyDictionary()
_load_lock = threading.Lock()


def compiled_passes(context: SparkContext) -> JavaObject | None:
    """Return a Java ``Passes`` instance with its JAR shipped to the executors, or None if it cannot be compiled."""
    with _load_lock:
        if context not in _loaded:
            try:
                _loaded[context] = _load_passes(context, _build_jar(context))
            except (OSError, subprocess.CalledProcessError) as error:
                log.warning(
                    "boosting falls back to slower Python tasks: %s",
                    getattr(error, "stderr", error),
                )
                _loaded[context] = None
        return _loaded[context]


def _build_jar(context: SparkContext) -> Path:
    """Compile the Java sources into a JAR in a temporary directory that Spark removes when the application ends."""
    get_java_property = context._jvm.java.lang.System.getProperty
    compiler = shutil.which("javac", path=Path(get_java_property("java.home"), "bin"))
    if compiler is None:
        raise FileNotFoundError("Spark's Java installation has no javac")
    build_dir = Path(
        tempfile.mkdtemp(prefix="quartercast-", dir=SparkFiles.getRootDirectory())
    ).resolve()
    sources = sorted(Path(__file__).parent.glob("*.java"))
    command = [
        compiler,
        *_JAVAC_OPTIONS,
        _MODULES,
        "-cp",
        get_java_property("java.class.path"),
        "-d",
        build_dir,
        *sources,
    ]
    subprocess.run(command, check=True, capture_output=True, text=True)
    jar = build_dir / f"{build_dir.name}.jar"
    with zipfile.ZipFile(jar, "w") as archive:
        for class_file in build_dir.rglob("*.class"):
            archive.write(class_file, class_file.relative_to(build_dir))
    return jar


def _load_passes(context: SparkContext, jar: Path) -> JavaObject:
    context._jsc.addJar(str(jar))
    net = context._jvm.java.net
    urls = context._gateway.new_array(net.URL, 1)
    urls[0] = net.URL(jar.as_uri())
    loader = net.URLClassLoader(urls, context._jsc.getClass().getClassLoader())
    return loader.loadClass("quartercast.Passes").newInstance()
