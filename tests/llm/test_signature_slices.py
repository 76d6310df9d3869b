"""Slices of the signatures that similar documents share."""

from shoplens.llm import shingle_join


def test_slices_hold_every_shared_signature_once(spark):
    signed = spark.createDataFrame([([*range(-50, 50)], 1), ([*range(-20, 80)], 2), ([99], 3)],
                                   "signatures array<long>, node long")
    slices = [[tuple(r) for r in shingle_join._shared(signed, part)
               .select("signature", "node", "least").collect()]
              for part in range(shingle_join.SIGNATURE_SLICES)]
    assert max(map(len, slices)) < 70
    assert sorted(sum(slices, [])) == [(s, n, 1) for s in range(-20, 50) for n in (1, 2)]
