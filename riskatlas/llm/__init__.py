"""Text-corpus operators for preparing training data at large scale.

Each module holds one operator as DataFrame-to-DataFrame functions; ``queries``
applies them to the tables of one folder.  Texts are processed whole, and a
null text counts as an empty one throughout.
"""
