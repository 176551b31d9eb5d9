"""Allocator tuning that lets Python workers reuse freed memory instead of requesting it from the OS again."""

import ctypes
import platform

# glibc mallopt parameter numbers, as defined in malloc.h.
_M_TRIM_THRESHOLD, _M_MMAP_THRESHOLD = -1, -3


def retain_freed_memory(megabytes: int) -> None:
    """Configure glibc to retain up to ``megabytes`` of freed memory in this process for reuse by the next batch.

    By default, large arrays are returned to the OS as soon as they are freed, so each batch incurs a page fault
    for every page it touches. On virtual machines this can cost many times more than the computation itself.
    """
    if platform.libc_ver()[0] == "glibc":
        mallopt = ctypes.CDLL(None).mallopt
        mallopt(_M_MMAP_THRESHOLD, (megabytes << 20) // 6)
        mallopt(_M_TRIM_THRESHOLD, megabytes << 20)
