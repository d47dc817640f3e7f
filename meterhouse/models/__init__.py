"""Models learned from the facts. Each takes a session and a warehouse folder, and changes nothing.

Training scans the facts once and reduces them to sums or counts whose number the dimensions bound.
Only those are iterated over, so every trip takes part however many there are.
"""
