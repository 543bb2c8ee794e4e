from tests.fixtures import (
    awkward_study,
    empty_study,
    mount,
    small_study,
    spark,
    study,
    tiny_slices,
)

__all__ = [
    "awkward_study",
    "empty_study",
    "mount",
    "small_study",
    "spark",
    "study",
    "tiny_slices",
]
