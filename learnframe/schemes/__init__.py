"""Learning schemes. Importing this package registers the built-in ones under their names."""

from learnframe.schemes.base import (
    SCHEMES,
    Incremental,
    Resumable,
    Scheme,
    register_scheme,
)
from learnframe.schemes.cluster_tree import BisectingKMeans
from learnframe.schemes.clusterers import GaussianMixture, KMeans, StoredClusters
from learnframe.schemes.descent import LinearDescent
from learnframe.schemes.filtered import Filtered
from learnframe.schemes.in_blocks import GrowingClusters, HoeffdingTree
from learnframe.schemes.linear import LinearRegression, RidgeRegression
from learnframe.schemes.margins import (
    KernelMachine,
    LogisticRegression,
    SupportVectorMachine,
    TwoLabelMachine,
)
from learnframe.schemes.mllib import MLlibScheme
from learnframe.schemes.multinomial import MultinomialBayes
from learnframe.schemes.naive_bayes import IncrementalNaiveBayes, NaiveBayes
from learnframe.schemes.networks import DeepNetwork, Perceptron
from learnframe.schemes.one_against_rest import OneAgainstRest
from learnframe.schemes.recursive_squares import RecursiveLeastSquares
from learnframe.schemes.rules import BasketRules, ClassRules, TableRules
from learnframe.schemes.token_tables import EmbeddingNetwork, WideLogisticRegression
from learnframe.schemes.trees import (
    DecisionTree,
    GradientBoostedTrees,
    RandomForest,
    SecondOrderBoosting,
)

__all__ = [
    "BasketRules",
    "BisectingKMeans",
    "ClassRules",
    "DecisionTree",
    "DeepNetwork",
    "EmbeddingNetwork",
    "Filtered",
    "GaussianMixture",
    "GradientBoostedTrees",
    "GrowingClusters",
    "HoeffdingTree",
    "Incremental",
    "IncrementalNaiveBayes",
    "KMeans",
    "KernelMachine",
    "LinearDescent",
    "LinearRegression",
    "LogisticRegression",
    "MLlibScheme",
    "MultinomialBayes",
    "NaiveBayes",
    "OneAgainstRest",
    "Perceptron",
    "RandomForest",
    "RecursiveLeastSquares",
    "Resumable",
    "RidgeRegression",
    "SCHEMES",
    "Scheme",
    "SecondOrderBoosting",
    "StoredClusters",
    "SupportVectorMachine",
    "TableRules",
    "TwoLabelMachine",
    "WideLogisticRegression",
    "register_scheme",
]
