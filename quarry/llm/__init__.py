"""Jobs that prepare text corpora for training language models.

Each module holds one operator as a function on DataFrames, and a job that
applies it to the ``documents`` table of a data folder.  Nothing outside this
package depends on it.
"""
