"""Tests for the DataFrame helpers shared by the corpus operators."""

from py4j.java_gateway import GatewayClient

from tests.support import rows_of
from tillflow import workspace
from tillflow.llm.frames import stored


def test_stored_triggers_full_gc_in_cluster_session(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workspace, "is_single_process", lambda _: False)
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path))
    monkeypatch.setattr(workspace, "ROOMY_HEAP_SHARE", 0, raising=False)
    java = spark._jvm.java
    jvm_object = java.lang.Object()
    weak_ref = java.lang.ref.WeakReference(jvm_object)
    # A full GC promotes the object to the old generation, where minor GCs cannot collect it.
    java.lang.System.gc()
    # Release it synchronously: ``detach`` only queues the release, so a fast step would finish first.
    GatewayClient.garbage_collect_object(
        jvm_object._gateway_client, jvm_object._target_id
    )

    assert rows_of(stored(spark.range(2))) == [(0,), (1,)]
    assert weak_ref.get() is None
